-- uses: routed_metrics, routed_baselines, routed_events, window_plan
-- uses: result_cells, due_pages, named_columns
WITH routed AS (
    SELECT 'metric' AS family, * EXCLUDE (stored) FROM routed_metrics
    UNION ALL SELECT 'baseline', * EXCLUDE (stored) FROM routed_baselines
    UNION ALL SELECT 'event', * EXCLUDE (stored) FROM routed_events
), texts AS (
    SELECT family, target_table, entry[1] AS column_name, entry[3] AS size, entry[2] AS text
    FROM (SELECT family, target_table, unnest(texts) AS entry
          FROM routed JOIN window_plan USING (controller, application, datatype)
          WHERE time_ms >= start_ms AND time_ms < end_ms)
    UNION ALL
    SELECT 'search', target_table, column_name, 120, cell
    FROM result_cells JOIN due_pages USING (page_id) JOIN named_columns USING (label)
    WHERE owner = [target_table] AND first_of_label AND column_type = 'string'
)
SELECT family, target_table, column_name, size, count(text) AS filled,
       count(*) FILTER (length(text) > size) AS cut, max(length(text))::INT AS longest
FROM texts GROUP BY ALL HAVING cut > 0
