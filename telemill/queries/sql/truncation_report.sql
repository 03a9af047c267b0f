WITH checked(table_name, column_name, size) AS (
    VALUES ('metric_docs', 'application', 50), ('metric_docs', 'frequency', 50),
           ('metric_docs', 'metric_name', 200), ('metric_docs', 'metric_path', 200),
           ('event_docs', 'controller', 50), ('event_docs', 'application', 50),
           ('event_docs', 'event_type', 50), ('event_docs', 'sub_type', 50),
           ('event_docs', 'severity', 20), ('event_docs', 'summary', 120)
), texts AS (
    SELECT 'metric_docs' AS table_name, column_name, text FROM metric_docs
    UNPIVOT (text FOR column_name IN (application, frequency, metric_name, metric_path))
    UNION ALL
    SELECT 'event_docs', column_name, text FROM event_docs
    UNPIVOT (text FOR column_name
             IN (controller, application, event_type, sub_type, severity, summary))
)
SELECT table_name, column_name, size, count(text) AS filled,
       count(*) FILTER (length(text) > size) AS too_long, max(length(text))::INT AS longest,
       count(DISTINCT text) - count(DISTINCT left(text, size)) AS merged
FROM checked LEFT JOIN texts USING (table_name, column_name) GROUP BY 1, 2, 3
