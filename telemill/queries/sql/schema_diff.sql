-- uses: schema_audit
WITH event_tables AS (
    SELECT 'default_events' AS table_name
    UNION
    SELECT lower(rule.event_table) FROM (SELECT unnest(app_rules) AS rule FROM export_config)
), wanted(column_name, want_type, want_size) AS (
    VALUES ('controller', 'varchar', 50), ('application', 'varchar', 50), ('id', 'bigint', NULL),
           ('eventtime', 'bigint', NULL), ('type', 'varchar', 50), ('subtype', 'varchar', 50),
           ('severity', 'varchar', 20), ('summary', 'varchar', 120),
           ('triggeredentityid', 'bigint', NULL), ('triggeredentityname', 'varchar', 120),
           ('triggeredentitytype', 'varchar', 120), ('eventtimestamp', 'timestamp', NULL)
), existing AS (
    SELECT DISTINCT ON (1, 2) lower(table_name) AS table_name, lower(column_name) AS column_name,
           column_type AS have_type, size AS have_size, nullable
    FROM schema_audit ORDER BY schema_audit.table_name, schema_audit.column_name
), actions AS (
    SELECT *, CASE WHEN table_name NOT IN (SELECT table_name FROM existing) THEN 'create'
                   WHEN have_type IS NULL THEN 'add' WHEN have_type <> want_type THEN 'wrong_type'
                   WHEN have_size < want_size THEN 'widen' ELSE 'keep' END AS action
    FROM event_tables
    JOIN wanted ON table_name IS NOT NULL
    LEFT JOIN existing USING (table_name, column_name)
)
SELECT table_name, column_name, have_type, have_size, action,
       if(action IN ('keep', 'wrong_type'), have_size, want_size) AS final_size,
       coalesce(nullable <> (column_name IN ('subtype', 'summary', 'triggeredentityname')), false)
           AS wrong_nullable
FROM actions
