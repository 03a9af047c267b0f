-- uses: json_measures
SELECT * EXCLUDE (kind, doc, response_id, doc_no, item_no, granularityminutes)
       REPLACE (left(controller, 50) AS controller, left(application, 50) AS application,
                left(metricname, 200) AS metricname, left(metricpath, 200) AS metricpath,
                left(frequency, 50) AS frequency)
FROM json_measures WHERE kind = 'metric' AND starttimeinmillis IS NOT NULL
