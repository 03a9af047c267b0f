-- Each application's distinct leaf paths.
-- uses: tree_entries
SELECT controller, application, metric_path, split(metric_path, '|') AS words,
       min(entry_id) AS entry_id
FROM tree_entries WHERE NOT is_folder GROUP BY ALL
