-- uses: distinct_requests
WITH timed AS (
    SELECT *, date_trunc('hour', make_timestamp(epoch_us(event_timestamp))) AS hour_start,
           make_timestamp(epoch_us(received_at)) <= hour_start + INTERVAL 65 MINUTES AS punctual
    FROM distinct_requests
)
SELECT account, hour_start, transaction_name,
       count(*) FILTER (punctual) AS on_time, count(*) FILTER (NOT punctual) AS late
FROM timed GROUP BY ALL
