-- uses: current_points
WITH apps AS (
    SELECT controller, app_name AS application, arg_max(app_id, listing_id) AS app_id
    FROM app_listing WHERE active GROUP BY ALL
)
SELECT controller, application, metric_id, baseline_id,
       date_diff('hour', CASE seasonality WHEN 'DAILY' THEN date_trunc('day', moment)
                              WHEN 'WEEKLY' THEN date_trunc('week', moment)
                              WHEN 'MONTHLY' THEN date_trunc('month', moment)
                              ELSE moment END, moment)::INT AS slot,
       count(*) AS points, avg(value) AS mean, stddev_pop(value) AS deviation
FROM (SELECT *, epoch_ms(start_time_in_millis) AS moment FROM current_points)
JOIN apps USING (controller, application)
JOIN baseline_defs USING (controller, app_id)
WHERE default_baseline AND value IS NOT NULL AND moment < TIMESTAMP '2025-03-31'
  AND (all_data OR moment >= TIMESTAMP '2025-03-31' - to_days(number_of_days))
GROUP BY ALL
