-- uses: metric_load, baseline_load, event_load, routed_rows, account_searches, account_hosts
WITH owned(table_name, controller, application, time_ms) AS (
    SELECT 'default_metrics', controller, application, starttimeinmillis FROM metric_load
    UNION ALL
    SELECT 'default_baselines', controller, application, starttimeinmillis FROM baseline_load
    UNION ALL
    SELECT 'default_events', controller, application, eventtime FROM event_load
)
SELECT 'ControllerData' AS table_type, table_name, controller, application,
       count(*) AS row_count, min(time_ms) AS oldest_ms, max(time_ms) AS newest_ms
FROM owned GROUP BY ALL
UNION ALL
SELECT 'AnalyticsData', target_table, host, account, count(time_ms), min(time_ms), max(until_ms)
FROM (SELECT DISTINCT account, target_table FROM account_searches)
JOIN account_hosts USING (account)
LEFT JOIN (FROM routed_rows WHERE family = 'search') USING (target_table)
GROUP BY ALL
