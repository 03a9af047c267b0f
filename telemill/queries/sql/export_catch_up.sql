-- uses: source_backlog, routed_rows
WITH windows AS (
    SELECT controller, application, datatype,
           ((begins - start_ms) // (14 * 86400000) + 1)::INT AS round_no,
           begins, least(current_ms, begins + 14 * 86400000) AS end_ms
    FROM (SELECT *, unnest(range(start_ms, current_ms, 14 * 86400000)) AS begins
          FROM source_backlog)
)
SELECT controller, application, datatype, round_no, begins AS start_ms, end_ms,
       count(*) FILTER (family <> 'baseline' AND time_ms >= begins AND time_ms < end_ms)
           AS rows_loaded,
       count(*) FILTER (family = 'baseline' AND time_ms >= begins AND time_ms < end_ms)
           AS baseline_rows
FROM windows LEFT JOIN routed_rows USING (controller, application, datatype)
GROUP BY ALL
