SELECT table_name, column_name, ordinal,
       CASE base WHEN 'character varying' THEN 'varchar' WHEN 'numeric' THEN 'decimal'
            WHEN 'timestamp without time zone' THEN 'timestamp' ELSE base END AS column_type,
       try_cast(regexp_extract(split(declared_type, '(')[2], '^\d+') AS INT) AS size,
       is_nullable <> 'NO' AS nullable,
       coalesce(list_count(column_indexes), 0)::INT AS index_count,
       coalesce(len([i FOR i IN column_indexes IF i.index_type = 'NORMAL' AND i.status = 'VALID']),
                0)::INT AS usable_indexes
FROM (SELECT *, lower(trim(split(declared_type, '(')[1], ' ')) AS base FROM target_columns)
