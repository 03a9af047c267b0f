WITH documents(family, controller, application, elements, usable) AS (
    SELECT 'metric', controller, application, len(metric_values),
           if(metric_name = 'METRIC DATA NOT FOUND', 0,
              len([v FOR v IN metric_values IF v.start_time_in_millis IS NOT NULL]))
    FROM metric_docs
    UNION ALL
    SELECT 'baseline', controller, application, len(data_timeslices),
           len([s FOR s IN data_timeslices
                IF s.start_time IS NOT NULL AND s.metric_value IS NOT NULL])
    FROM baseline_docs
    UNION ALL
    SELECT 'event', controller, application, 1, 1 FROM event_docs
)
SELECT family, controller, application, count(*) AS documents,
       coalesce(sum(elements), 0)::BIGINT AS attempted, coalesce(sum(usable), 0)::BIGINT AS loaded,
       attempted - loaded AS dropped, count(*) FILTER (coalesce(usable, 0) = 0) AS empty_documents
FROM documents GROUP BY 1, 2, 3
