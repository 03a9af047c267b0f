-- The last delivered version of each series and time.
-- uses: timed_values
SELECT * FROM timed_values
QUALIFY row_number() OVER (
    PARTITION BY controller, application, metric_id, start_time_in_millis
    ORDER BY fetched_at DESC, doc_id DESC, value_no DESC) = 1
