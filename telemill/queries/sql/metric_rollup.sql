-- uses: current_points
WITH bucketed AS (
    SELECT *, time_bucket(to_minutes(granularity_minutes), epoch_ms(start_time_in_millis))
               AS bucket_start,
           if(count > 0 AND sum IS NOT NULL, count, NULL) AS n, if(count > 0, sum, NULL) AS total
    FROM (SELECT *, unnest([60, 1440]) AS granularity_minutes FROM current_points)
), centred AS (
    SELECT *, sum(total) OVER bucket / sum(n) OVER bucket AS mean FROM bucketed
    WINDOW bucket AS (
        PARTITION BY controller, application, metric_id, granularity_minutes, bucket_start)
)
SELECT controller, application, metric_id, granularity_minutes, bucket_start, count(*) AS points,
       min(min) AS min, max(max) AS max, sum(occurrences)::BIGINT AS occurrences,
       last(current ORDER BY start_time_in_millis) AS currentvalue, sum(n)::BIGINT AS count,
       sum(total)::BIGINT AS sum, any_value(mean) AS value,
       sqrt(sum(n * (coalesce(standard_deviation, 0) ** 2 + (total / n - mean) ** 2)) / sum(n))
           AS standarddeviation
FROM centred GROUP BY ALL
