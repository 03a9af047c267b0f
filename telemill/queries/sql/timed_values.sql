-- Every delivered metric value that has a time, beside its document.
-- uses: real_metric_docs
SELECT * EXCLUDE (element), element.*
FROM (
    SELECT * EXCLUDE (metric_values), unnest(metric_values) AS element,
           generate_subscripts(metric_values, 1) AS value_no
    FROM real_metric_docs
)
WHERE element.start_time_in_millis IS NOT NULL
