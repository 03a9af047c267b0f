-- uses: distinct_requests
SELECT account, transaction_name, event_timestamp, application, segments_tier,
       count(DISTINCT request_id) AS requests
FROM (SELECT *, unnest(if(len(segments) > 0, [s.tier FOR s IN segments], [NULL])) AS segments_tier
      FROM distinct_requests)
GROUP BY ALL
