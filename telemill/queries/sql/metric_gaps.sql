-- uses: current_points
WITH spaced AS (
    SELECT *, 60000 * CASE frequency WHEN 'ONE_MIN' THEN 1 WHEN 'TEN_MIN' THEN 10
                           WHEN 'SIXTY_MIN' THEN 60 END AS step,
           lead(start_time_in_millis) OVER (PARTITION BY controller, application, metric_id
                                            ORDER BY start_time_in_millis) AS gap_end_ms
    FROM current_points
)
SELECT controller, application, metric_id, start_time_in_millis + step AS gap_start_ms, gap_end_ms,
       ceil((gap_end_ms - gap_start_ms) / step)::BIGINT AS missing_steps
FROM spaced WHERE gap_end_ms > gap_start_ms
