-- uses: routed_events, window_plan
SELECT target_table, stored.*
FROM routed_events JOIN window_plan USING (controller, application, datatype)
WHERE time_ms >= start_ms AND time_ms < end_ms
