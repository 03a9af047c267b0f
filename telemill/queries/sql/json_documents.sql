-- The objects in good payloads.
-- uses: good_responses
SELECT response_id, kind, controller, application, unnest(body -> '$[*]') AS doc,
       generate_subscripts(body -> '$[*]', 1)::INT AS doc_no
FROM good_responses
