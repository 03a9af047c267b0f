-- uses: current_points
SELECT controller, application, metric_id, start_time_in_millis, doc_id, metric_path,
       min, max, count, sum, value, standard_deviation
FROM current_points
