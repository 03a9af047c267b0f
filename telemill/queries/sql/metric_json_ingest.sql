-- uses: json_measures, call_answers
SELECT * EXCLUDE (kind, doc, granularityminutes) RENAME (item_no AS value_no)
FROM json_measures SEMI JOIN call_answers USING (response_id) WHERE kind = 'metric'
