-- uses: application_resolve
WITH defaults AS (
    SELECT controller, app_id, max(baseline_id) AS default_id
    FROM baseline_defs WHERE default_baseline GROUP BY ALL
)
SELECT controller, application, baseline_id, baseline_name, seasonality, number_of_days,
       baseline_id IS NOT DISTINCT FROM default_id AS is_default
FROM application_resolve
JOIN baseline_defs USING (controller, app_id)
LEFT JOIN defaults USING (controller, app_id)
WHERE app_id <> -1 AND (is_default OR NOT only_default_baseline)
