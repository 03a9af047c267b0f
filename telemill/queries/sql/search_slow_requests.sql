-- uses: distinct_requests
WITH slowest AS (
    SELECT request_id, segment.tier AS slowest_tier
    FROM (SELECT request_id, unnest(segments) AS segment, generate_subscripts(segments, 1) AS step
          FROM distinct_requests)
    WHERE step > 1 AND segment.duration_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY segment.duration_ms DESC, step) = 1
)
SELECT row_number() OVER (ORDER BY response_time_ms DESC, request_id)::INT AS place, request_id,
       account, application, transaction_name, event_timestamp, response_time_ms, slowest_tier
FROM distinct_requests LEFT JOIN slowest USING (request_id)
WHERE response_time_ms >= 0 QUALIFY place <= 20000
