-- uses: timed_values, current_points
WITH early_points AS (
    SELECT * FROM timed_values WHERE fetched_at < TIMESTAMPTZ '2025-03-20 00:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY controller, application, metric_id, start_time_in_millis
        ORDER BY fetched_at DESC, doc_id DESC, value_no DESC) = 1
), days AS (
    SELECT is_final, controller, application, metric_id,
           epoch_ms(start_time_in_millis)::DATE AS day,
           {'points': count(*), 'value_sum': sum(value)::BIGINT, 'value_max': max(value)} AS figures
    FROM (SELECT true AS is_final, * FROM current_points
          UNION ALL SELECT false, * FROM early_points)
    GROUP BY ALL
)
SELECT controller, application, metric_id, day, unnest(later.figures),
       CASE WHEN early.figures IS NULL THEN 'new'
            WHEN early.figures IS DISTINCT FROM later.figures THEN 'changed' ELSE 'same'
       END AS change
FROM (FROM days WHERE is_final) later
LEFT JOIN (FROM days WHERE NOT is_final) early USING (controller, application, metric_id, day)
