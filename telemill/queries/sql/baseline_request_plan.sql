-- uses: window_plan, application_resolve, baseline_select, wanted_metric_docs
WITH pieces AS (
    SELECT *, unnest(range(start_ms, end_ms, 1440 * slice_ms)) AS begins
    FROM (SELECT *, granularity_minutes::BIGINT * 60000 AS slice_ms
          FROM window_plan JOIN application_resolve USING (controller, application))
    WHERE datatype = 'MetricData'
)
SELECT DISTINCT controller, application, metric_id, baseline_id,
       ((begins - start_ms) // (1440 * slice_ms) + 1)::INT AS piece_no, begins AS start_ms,
       least(end_ms, begins + 1440 * slice_ms) AS end_ms,
       least(1440, ceil((end_ms - begins) / slice_ms))::INT AS slices
FROM pieces
JOIN wanted_metric_docs USING (controller, application)
JOIN baseline_select USING (controller, application)
