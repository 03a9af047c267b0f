-- The search pages that the next export loads.
-- uses: routed_pages, window_plan
SELECT target_table, page_id
FROM routed_pages JOIN window_plan USING (controller, application, datatype)
WHERE time_ms >= start_ms AND time_ms < end_ms
