-- uses: timed_values, covering_slices
SELECT DISTINCT controller, application, metric_id, start_time_in_millis, value, baseline_id,
       baseline_value, baseline_deviation
FROM timed_values JOIN covering_slices USING (controller, application, metric_id)
WHERE start_time_in_millis >= slice_start AND start_time_in_millis < slice_end
  AND baseline_deviation > 0 AND abs(value::HUGEINT - baseline_value) > 3 * baseline_deviation
