-- uses: current_points, covering_slices
SELECT controller, application, metric_id, start_time_in_millis, value, baseline_id,
       baseline_value, baseline_deviation,
       if(baseline_deviation > 0, (value::HUGEINT - baseline_value) / baseline_deviation, NULL)
           AS score
FROM current_points JOIN covering_slices USING (controller, application, metric_id)
WHERE value IS NOT NULL AND start_time_in_millis >= slice_start AND start_time_in_millis < slice_end
QUALIFY row_number() OVER (PARTITION BY controller, application, metric_id, start_time_in_millis
                           ORDER BY slice_version DESC) = 1
