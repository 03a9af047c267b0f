-- uses: timed_values
WITH records(folded, time_ms, fetched_at) AS (
    SELECT [lower(controller), lower(application), 'metricdata'], start_time_in_millis, fetched_at
    FROM timed_values
    UNION ALL
    SELECT [lower(controller), lower(application), 'eventdata'], event_time, fetched_at
    FROM event_docs
)
SELECT controller, application, datatype, count(*) FILTER (time_ms >= lastruntimestamp) AS pending,
       min(time_ms) FILTER (time_ms >= lastruntimestamp) AS oldest_pending_ms,
       count(*) FILTER (time_ms < lastruntimestamp
                        AND epoch_us(fetched_at) > (lastruntimestamp + 300000) * 1000) AS missed
FROM run_control
LEFT JOIN records ON folded = [lower(controller), lower(application), lower(datatype)]
WHERE lower(datatype) IN ('metricdata', 'eventdata') GROUP BY ALL
