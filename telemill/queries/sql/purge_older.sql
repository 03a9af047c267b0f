-- uses: metric_load
SELECT controller, application, count(*) FILTER (NOT stays) AS purged,
       count(*) FILTER (stays) AS kept, min(starttimeinmillis) FILTER (stays) AS oldest_ms,
       (sum(value) FILTER (stays))::BIGINT AS value_sum
FROM (SELECT *, starttimestamp >= TIMESTAMP '2025-03-10 12:00:00' AS stays FROM metric_load)
GROUP BY ALL
