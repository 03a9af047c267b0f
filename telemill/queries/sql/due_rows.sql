-- The rows of all four families that the next export loads.
-- uses: routed_rows, window_plan
SELECT * FROM routed_rows JOIN window_plan USING (controller, application, datatype)
WHERE time_ms >= start_ms AND time_ms < end_ms
