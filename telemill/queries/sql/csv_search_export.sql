-- uses: loadable_pages, account_hosts, page_fields, result_rows, result_cells
WITH folders AS (
    SELECT page_id, regexp_replace(coalesce(table_prefix, 'analytics_') || search_name,
                                   '[./_[:space:]]+', '_', 'g') AS folder
    FROM loadable_pages LEFT JOIN account_hosts USING (account)
), labels AS (
    SELECT folder, label, min([page_id, field_no]) AS appears
    FROM page_fields JOIN folders USING (page_id) WHERE label <> '' GROUP BY ALL
)
SELECT folder, label, row_number() OVER (PARTITION BY folder ORDER BY appears)::INT AS ordinal,
       replace(label, ',', '_') AS header,
       (SELECT count(*) FROM result_rows JOIN folders USING (page_id)
        WHERE folders.folder = labels.folder) AS row_count,
       (SELECT count(cell) FROM result_cells cells JOIN folders USING (page_id)
        WHERE folders.folder = labels.folder AND cells.label = labels.label AND first_of_label)
           AS filled
FROM labels
