-- The fields of the loadable pages.
-- uses: loadable_pages
SELECT page_id, account, search_name, field_no, field.label,
       CASE field.type WHEN 'integer' THEN 'bigint' WHEN 'float' THEN 'double'
            WHEN 'boolean' THEN 'boolean' WHEN 'date' THEN 'timestamp' ELSE 'string'
       END AS column_type
FROM (SELECT *, unnest(result_fields) AS field, generate_subscripts(result_fields, 1) AS field_no
      FROM loadable_pages)
