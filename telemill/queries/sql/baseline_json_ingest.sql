-- uses: json_measures, call_answers
SELECT * EXCLUDE (kind, doc, metricname, metricpath) RENAME (item_no AS slice_no)
FROM json_measures SEMI JOIN call_answers USING (response_id) WHERE kind = 'baseline'
