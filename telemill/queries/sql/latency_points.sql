-- The current points of latency metrics that have observations.
-- uses: current_points
SELECT * FROM current_points
WHERE count > 0 AND sum IS NOT NULL AND ends_with(metric_path, '|Latency (ms)')
