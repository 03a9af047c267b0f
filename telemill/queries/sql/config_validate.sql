-- uses: numbered_rules, reserved_names
WITH findings(source_name, item, item_no, problem) AS (
    SELECT source_name, 'section', 0, unnest([
        if(url IS NULL, 'no_url', NULL), if(lag_minutes < 0, 'negative_lag', NULL)])
    FROM export_config WHERE kind IN ('controller', 'account')
    UNION ALL
    SELECT source_name, 'section', 0, unnest([
        if(client_id = split(client_id, '@')[1] || '@' || split(source_name, '.')[1],
           NULL, 'bad_client_id'),
        if(len(app_rules) > 0 OR all_saved_searches, NULL, 'no_applications')])
    FROM export_config WHERE kind = 'controller'
    UNION ALL
    SELECT controller, 'rule', rule_no, unnest([
        if(name IS NULL, 'no_name', NULL),
        if(all_metrics IS NOT FALSE OR all_events OR len(metrics) > 0, NULL, 'nothing_to_export')])
    FROM numbered_rules
    UNION ALL
    SELECT controller, item, rule_no,
           CASE WHEN length(given) > 64 THEN 'too_long'
                WHEN NOT regexp_matches(given, '^\pL') THEN 'bad_start'
                WHEN lower(given) IN (FROM reserved_names) THEN 'reserved' END
    FROM (SELECT controller, rule_no,
                 unnest(['metric_table', 'event_table', 'baseline_table']) AS item,
                 unnest([metric_table, event_table, baseline_table]) AS given
          FROM numbered_rules)
    UNION ALL
    SELECT source_name, 'search', generate_subscripts(searches, 1)::INT, unnest([
        if(s.name IS NOT NULL AND s.queries[1] <> '', NULL, 'incomplete') FOR s IN searches])
    FROM export_config WHERE kind = 'account'
)
SELECT * FROM findings WHERE problem IS NOT NULL
