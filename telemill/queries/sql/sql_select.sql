-- uses: event_load, metric_load
SELECT controller, application,
       if(lower(coalesce(subtype, 'null')) IN ('null', '[null]'), 'null', subtype) AS subtype,
       count(*) AS event_rows, count(*) FILTER (severity = 'ERROR') AS error_rows,
       (SELECT count(*) FROM metric_load m
        WHERE m.controller = e.controller AND m.application = e.application) AS metric_rows
FROM event_load e GROUP BY controller, application, e.subtype
