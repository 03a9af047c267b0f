-- uses: metric_table_rows
SELECT stored.controller, stored.application, stored.starttimestamp::DATE AS day,
       count(*) AS row_count, sum(value)::BIGINT AS value_sum
FROM metric_table_rows
WHERE fetched_at < TIMESTAMPTZ '2025-03-20 00:00:00Z'
   OR (controller = 'alder.apm.example' AND application = 'storefront-prod'
       AND day BETWEEN DATE '2025-03-10' AND DATE '2025-03-23')
GROUP BY 1, 2, 3
