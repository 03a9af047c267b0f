-- uses: current_points
SELECT controller, application, metric_id,
       date_trunc('hour', epoch_ms(start_time_in_millis)) AS hour_start, count(*) AS points,
       min(value) AS value_min, max(value) AS value_max, sum(value)::BIGINT AS value_sum
FROM current_points GROUP BY ALL
