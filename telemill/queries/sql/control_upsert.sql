WITH landed AS (
    SELECT controller, application, 'MetricData' AS kind, fetched_at FROM metric_docs
    UNION ALL SELECT controller, application, 'EventData', fetched_at FROM event_docs
), updates AS (
    SELECT [lower(controller), lower(application), lower(kind)] AS folded,
           min([controller, application, kind]) AS spelled, max(epoch_us(fetched_at)) // 1000 AS ms
    FROM landed GROUP BY 1
)
SELECT coalesce(controller, spelled[1]) AS controller,
       coalesce(application, spelled[2]) AS application, coalesce(datatype, spelled[3]) AS datatype,
       coalesce(ms, lastruntimestamp) AS lastruntimestamp,
       CASE WHEN ms IS NULL THEN 'kept' WHEN run.controller IS NULL THEN 'inserted'
            ELSE 'updated' END AS change
FROM run_control run
FULL JOIN updates ON folded = [lower(controller), lower(application), lower(datatype)]
