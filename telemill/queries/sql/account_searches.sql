-- uses: account_hosts, reserved_names
WITH offered AS (
    SELECT account, table_prefix, false AS saved, searches FROM account_hosts
    UNION ALL
    SELECT account, own.table_prefix, true, linked.searches
    FROM account_hosts own JOIN export_config linked ON linked.source_name = own.linked_controller
    WHERE linked.kind = 'controller' AND linked.all_saved_searches
), chosen AS (
    SELECT *, replace(coalesce(table_prefix, 'analytics_') || item.name, '.', '_') AS undotted,
           if(regexp_matches(undotted, '^\pL'), '', 'a') || undotted AS lettered,
           lower(regexp_replace(lettered, '[^\pL\p{Nd}_]', '', 'g')) AS cleaned
    FROM (SELECT *, unnest(searches) AS item, generate_subscripts(searches, 1) AS place
          FROM offered)
    WHERE item.name IS NOT NULL AND item.queries[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY account, item.name ORDER BY saved, place) = 1
)
SELECT account, item.name AS search_name, item.queries[1] AS query_text,
       if(saved OR coalesce(item.row_limit, 0) = 0, 20000, item.row_limit) AS row_limit, saved,
       left(cleaned || if(cleaned IN (FROM reserved_names), '_c', ''), 30) AS target_table
FROM chosen
