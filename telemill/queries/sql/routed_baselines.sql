-- The baseline rows that an export would load if it had no windows.
-- uses: baseline_table_rows, baseline_select, application_resolve, wanted_metric_docs
SELECT baseline_table AS target_table, controller, application, 'MetricData' AS datatype,
       start_time AS time_ms, stored, texts
FROM baseline_table_rows
JOIN baseline_select USING (controller, application, baseline_id)
JOIN application_resolve USING (controller, application)
SEMI JOIN wanted_metric_docs USING (controller, application, metric_id)
