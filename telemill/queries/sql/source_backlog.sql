-- Every source that isn't up to date: where it stands, and where it would be up to date.
-- uses: application_resolve, account_hosts
WITH sources AS (
    SELECT controller, application, unnest(['MetricData', 'EventData']) AS datatype, lag_minutes
    FROM application_resolve JOIN export_config ON source_name = controller
    UNION ALL
    SELECT host, account, 'AnalyticsData', lag_minutes FROM account_hosts WHERE host IS NOT NULL
), standing AS (
    SELECT *, epoch_ms(TIMESTAMP '2025-03-31') AS now_ms, (
        SELECT max(lastruntimestamp) FROM run_control run
        WHERE lower(run.controller) = lower(sources.controller)
          AND lower(run.application) = lower(sources.application)
          AND lower(run.datatype) = lower(sources.datatype)) AS last_run
    FROM sources
)
SELECT controller, application, datatype, last_run IS NULL AS first_run,
       coalesce(last_run, now_ms - 48 * 3600000) AS start_ms,
       now_ms - abs(coalesce(lag_minutes, 5)::BIGINT) * 60000 AS current_ms
FROM standing WHERE current_ms > start_ms
