-- uses: metric_load
SELECT 'default_metrics' AS table_name, count(*) AS rows_before, true AS table_exists,
       count(*) FILTER ((count = 0 OR frequency = 'ONE_MIN') IS NOT TRUE) AS rows_after
FROM metric_load
UNION ALL SELECT 'default_events', count(*), false, NULL FROM event_docs
UNION ALL SELECT 'default_baselines', NULL, false, NULL
