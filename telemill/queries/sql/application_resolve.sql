-- uses: numbered_rules
WITH explicit AS (
    SELECT controller, name AS application, min(rule_no) AS rule_no
    FROM numbered_rules WHERE name IS NOT NULL AND is_regex IS NOT TRUE GROUP BY ALL
), listed AS (
    SELECT controller, app_name AS application, arg_max(app_id, listing_id) AS app_id
    FROM app_listing WHERE active AND category <> 'iot' GROUP BY ALL
), matching AS (
    SELECT controller, application, min(rule_no) AS rule_no
    FROM listed JOIN numbered_rules USING (controller)
    WHERE application <> '' AND is_regex AND try(regexp_full_match(application, name))
      AND NOT EXISTS (
          FROM explicit
          WHERE explicit.controller = listed.controller
            AND lower(explicit.application) = lower(listed.application))
    GROUP BY ALL
)
SELECT controller, application, rule_no, coalesce(app_id, -1) AS app_id,
       coalesce(all_metrics, true) AS all_metrics, coalesce(all_events, false) AS all_events,
       coalesce(only_default_baseline, true) AS only_default_baseline,
       lower(coalesce(metric_table, 'default_metrics')) AS metric_table,
       lower(coalesce(event_table, 'default_events')) AS event_table,
       lower(coalesce(baseline_table, 'default_baselines')) AS baseline_table,
       if(granularity_minutes > 0, granularity_minutes, 60) AS granularity_minutes
FROM (FROM explicit UNION ALL FROM matching)
JOIN numbered_rules USING (controller, rule_no)
LEFT JOIN listed USING (controller, application)
