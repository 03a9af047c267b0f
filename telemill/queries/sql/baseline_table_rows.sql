-- Each usable baseline slice with the row that it becomes, as the struct `stored`.
-- uses: real_metric_docs
WITH latest AS (
    SELECT controller, application, metric_id, metric_name FROM real_metric_docs
    QUALIFY row_number() OVER (
        PARTITION BY controller, application, metric_id ORDER BY fetched_at DESC, doc_id DESC) = 1
), slices AS (
    SELECT * EXCLUDE (slice), slice.start_time, slice.metric_value AS v
    FROM (SELECT * EXCLUDE (metric_name), unnest(data_timeslices) AS slice FROM baseline_docs)
)
SELECT controller, application, metric_id, baseline_id, start_time, {
    'controller': left(controller, 50), 'application': left(application, 50),
    'metricname': left(metric_name, 200), 'baseline': left(baseline_name, 200),
    'frequency': left(frequency, 50), 'userange': v.use_range, 'metricid': metric_id,
    'starttimeinmillis': start_time, 'occurrences': v.occurrences, 'currentvalue': v.current,
    'min': v.min, 'max': v.max, 'count': v.count, 'sum': v.sum, 'value': v.value,
    'standarddeviation': v.standard_deviation, 'starttimestamp': epoch_ms(start_time)
} AS stored,
[('controller', controller, 50), ('application', application, 50), ('frequency', frequency, 50),
 ('metricname', metric_name, 200), ('baseline', baseline_name, 200)] AS texts
FROM slices
JOIN baseline_defs USING (controller, baseline_id)
JOIN latest USING (controller, application, metric_id)
WHERE start_time IS NOT NULL AND v IS NOT NULL
