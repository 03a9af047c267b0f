-- uses: first_events, distinct_requests
WITH delays(feed, source_name, delay) AS (
    SELECT 'event', controller, epoch_us(fetched_at) // 1000 - event_time FROM first_events
    UNION ALL
    SELECT 'request', account, epoch_us(received_at) // 1000 - epoch_us(event_timestamp) // 1000
    FROM distinct_requests
)
SELECT feed, source_name, count(*) AS records, count(*) FILTER (delay > 300000) AS over_5_min,
       count(*) FILTER (delay > 3600000) AS over_60_min,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_ms,
       max(delay) AS max_delay_ms
FROM delays GROUP BY 1, 2
