-- Metric documents other than the placeholders for missing data.
SELECT * FROM metric_docs WHERE metric_name IS DISTINCT FROM 'METRIC DATA NOT FOUND'
