-- uses: metric_baseline_deviation
WITH marked AS (
    SELECT *, start_time_in_millis AS ms,
           (abs(lag(score) OVER series) > 3
            AND start_time_in_millis - lag(start_time_in_millis) OVER series <= 3600000) IS NOT TRUE
               AS starts
    FROM metric_baseline_deviation WHERE score IS NOT NULL
    WINDOW series AS (PARTITION BY controller, application, metric_id ORDER BY start_time_in_millis)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY controller, application, metric_id ORDER BY ms)
               AS episode
    FROM marked WHERE abs(score) > 3
)
SELECT controller, application, metric_id, min(ms) AS first_ms, max(ms) AS last_ms,
       count(*) AS points, max(abs(score)) AS peak_score
FROM numbered GROUP BY controller, application, metric_id, episode
