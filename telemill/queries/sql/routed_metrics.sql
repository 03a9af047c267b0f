-- The metric rows that an export would load if it had no windows.
-- uses: metric_table_rows, wanted_metric_docs
SELECT metric_table AS target_table, controller, application, 'MetricData' AS datatype,
       start_time_in_millis AS time_ms, stored, texts
FROM metric_table_rows JOIN wanted_metric_docs USING (doc_id, controller, application)
