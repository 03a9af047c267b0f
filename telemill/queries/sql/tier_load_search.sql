-- One of the searches that search_text_run executes: requests per application and segment tier
-- in the next window of one account.
-- uses: search_transaction_details, window_plan
SELECT details.application, segments_tier, sum(requests)::BIGINT AS count_c
FROM search_transaction_details details JOIN window_plan ON window_plan.application = account
WHERE account = 'alder-insights'
  AND epoch_us(event_timestamp) >= start_ms * 1000 AND epoch_us(event_timestamp) < end_ms * 1000
GROUP BY ALL
