-- uses: good_responses, call_answers
WITH calls AS (
    SELECT call_id, count(*) AS attempts,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures
    FROM raw_responses GROUP BY ALL
)
SELECT call_id, attempts, failures, response_id,
       CASE WHEN response_id IS NULL THEN 'gave_up' WHEN body IS NULL THEN 'rejected'
            WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'parsed' END AS outcome,
       json_array_length(body)::INT AS documents
FROM calls
LEFT JOIN call_answers USING (call_id)
LEFT JOIN good_responses USING (call_id, response_id)
