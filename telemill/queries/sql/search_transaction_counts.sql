-- uses: distinct_requests
SELECT account, starttimestamp, starttimestamp + INTERVAL 14 DAYS AS endtimestamp,
       transaction_name, count(*) AS requests
FROM (SELECT *, time_bucket(INTERVAL 14 DAYS, make_timestamp(epoch_us(event_timestamp)),
                            TIMESTAMP '2025-03-01') AS starttimestamp
      FROM distinct_requests)
GROUP BY ALL
