-- uses: first_events, latency_points
WITH nearby AS (
    SELECT e.controller, event_id, e.application, event_time, count, sum,
           start_time_in_millis < event_time AS earlier
    FROM first_events e
    LEFT JOIN latency_points p ON p.controller = e.controller AND p.application = e.application
        AND start_time_in_millis BETWEEN event_time - 3600000 AND event_time + 3599999
    WHERE event_type = 'RELEASE_ROLLED_OUT'
)
SELECT controller, event_id, application, event_time,
       count(*) FILTER (earlier) AS points_before, count(*) FILTER (NOT earlier) AS points_after,
       sum(sum) FILTER (earlier) / sum(count) FILTER (earlier) AS latency_before,
       sum(sum) FILTER (NOT earlier) / sum(count) FILTER (NOT earlier) AS latency_after
FROM nearby GROUP BY ALL
