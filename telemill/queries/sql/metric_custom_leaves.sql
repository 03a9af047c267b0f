-- uses: listed_names
SELECT 'prefix' AS mode, * EXCLUDE (words)
FROM listed_names WHERE starts_with(metric_path, 'Custom Metrics|')
UNION ALL
SELECT 'strict', * EXCLUDE (words) FROM listed_names WHERE contains('Custom Metrics', metric_path)
