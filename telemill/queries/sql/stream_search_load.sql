-- uses: page_fields, result_rows, result_cells
SELECT account, search_name, label, coalesce(any_value(table_rows), 0) AS row_count,
       count(as_text) AS filled, count(DISTINCT as_text) AS distinct_values
FROM (SELECT DISTINCT account, search_name, label FROM page_fields WHERE label <> '')
LEFT JOIN (SELECT account, search_name, count(*) AS table_rows FROM result_rows GROUP BY ALL)
    USING (account, search_name)
LEFT JOIN (FROM result_cells WHERE first_of_label) USING (account, search_name, label)
GROUP BY ALL
