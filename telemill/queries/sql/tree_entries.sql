-- The named entries of the metric trees, with their paths.
SELECT *, if(parent_path = '', entry_name, parent_path || '|' || entry_name) AS metric_path,
       entry_type IS NOT DISTINCT FROM 'folder' AS is_folder
FROM metric_tree WHERE entry_name <> ''
