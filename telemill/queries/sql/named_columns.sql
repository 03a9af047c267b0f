-- The columns of every search (owner [account, name]) and of every table that the next export
-- fills (owner [table]), named one after the other.
-- uses: page_fields, due_pages, reserved_names
WITH RECURSIVE owned AS (
    SELECT [account, search_name] AS owner, * FROM page_fields
    UNION ALL
    SELECT [target_table], page_fields.* FROM page_fields JOIN due_pages USING (page_id)
), firsts AS (
    SELECT *, if(regexp_matches(label, '^\pL'), '', 'a') || replace(label, '.', '_') AS lettered,
           lower(regexp_replace(lettered, '[^\pL\p{Nd}_]', '', 'g')) AS cleaned
    FROM owned WHERE label <> ''
    QUALIFY row_number() OVER (PARTITION BY owner, label ORDER BY page_id, field_no) = 1
), wishes AS (
    SELECT owner, label, column_type,
           row_number() OVER (PARTITION BY owner ORDER BY page_id, field_no)::INT AS ordinal,
           left(cleaned || if(cleaned IN (FROM reserved_names), '_c', ''), 30) AS wish
    FROM firsts
), naming(owner, ordinal, taken) AS (
    SELECT DISTINCT owner, 0, ['starttimestamp', 'endtimestamp'] FROM wishes
    UNION ALL
    SELECT wishes.owner, wishes.ordinal, list_append(taken, [
        name
        FOR name IN [wish] || [left(wish, 29 - length(n::VARCHAR)) || '_' || n
                               FOR n IN range(2, len(taken) + 3)]
        IF NOT list_contains(taken, name)][1])
    FROM naming JOIN wishes ON wishes.owner = naming.owner AND wishes.ordinal = naming.ordinal + 1
)
SELECT owner, label, ordinal, taken[-1] AS column_name, column_type
FROM wishes JOIN naming USING (owner, ordinal)
