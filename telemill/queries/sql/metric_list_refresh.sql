-- uses: application_resolve, numbered_rules, metric_tree_walk, strict_patterns
WITH names AS (
    SELECT controller, application, unnest(metrics) AS metric_name, 'configured' AS origin
    FROM application_resolve app JOIN numbered_rules USING (controller, rule_no)
    WHERE NOT app.all_metrics
    UNION ALL
    SELECT controller, application, metric_path, 'discovered'
    FROM application_resolve JOIN metric_tree_walk USING (controller, application)
    WHERE all_metrics AND starts_with(metric_path, 'Custom Metrics|')
    UNION ALL
    SELECT app.controller, app.application, pattern, 'catalogue'
    FROM application_resolve app JOIN strict_patterns shared ON shared.controller IS NULL
    WHERE all_metrics
)
SELECT controller, application, metric_name, max(origin) AS origin
FROM names WHERE metric_name IS NOT NULL GROUP BY ALL
