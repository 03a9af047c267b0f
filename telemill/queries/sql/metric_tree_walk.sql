-- uses: tree_entries
WITH RECURSIVE reached AS (
    SELECT *, 1 AS depth FROM tree_entries WHERE parent_path = ''
    UNION
    SELECT child.*, reached.depth + 1
    FROM tree_entries child JOIN reached USING (controller, application)
    WHERE reached.is_folder AND child.parent_path = reached.metric_path
)
SELECT controller, application, metric_path, min(depth) AS depth, min(entry_id) AS entry_id
FROM reached WHERE NOT is_folder GROUP BY ALL
