-- The first successful response of each call.
SELECT call_id, response_id FROM raw_responses WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY attempt, response_id) = 1
