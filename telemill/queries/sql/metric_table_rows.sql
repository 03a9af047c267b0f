-- Each metric value with the row that it becomes, as the struct `stored`, and its
-- uncut `texts` with their columns and sizes.
-- uses: timed_values
SELECT *, {
    'controller': left(controller, 50), 'application': left(application, 50),
    'metricname': left(metric_name, 200), 'metricpath': left(metric_path, 200),
    'frequency': left(frequency, 50), 'userange': use_range, 'metricid': metric_id,
    'starttimeinmillis': start_time_in_millis, 'occurrences': occurrences,
    'currentvalue': current, 'min': min, 'max': max, 'count': count, 'sum': sum, 'value': value,
    'standarddeviation': standard_deviation, 'starttimestamp': epoch_ms(start_time_in_millis)
} AS stored,
[('controller', controller, 50), ('application', application, 50), ('frequency', frequency, 50),
 ('metricname', metric_name, 200), ('metricpath', metric_path, 200)] AS texts
FROM timed_values
