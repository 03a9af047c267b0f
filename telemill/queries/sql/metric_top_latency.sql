-- uses: latency_points
WITH daily AS (
    SELECT controller, application, epoch_ms(start_time_in_millis)::DATE AS day, metric_id,
           arg_max(metric_path, start_time_in_millis) AS metric_path,
           sum(count)::BIGINT AS observations, sum(sum) / sum(count) AS mean_latency
    FROM latency_points GROUP BY ALL
)
SELECT controller, application, day,
       row_number() OVER (PARTITION BY controller, application, day
                          ORDER BY mean_latency DESC, metric_id)::INT AS place,
       metric_id, metric_path, observations, mean_latency
FROM daily QUALIFY place <= 10
