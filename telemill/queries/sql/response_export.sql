-- uses: metric_json_ingest, event_json_ingest, application_resolve, numbered_rules
-- uses: event_type_select, window_plan
WITH apps AS (
    SELECT app.*, metrics,
           [upper(trim(s, ' ')) FOR s IN split(severities, ',') IF trim(s, ' ') <> ''] AS given
    FROM application_resolve app JOIN numbered_rules USING (controller, rule_no)
), wanted(family, target_table, controller, application, datatype, time_ms) AS (
    SELECT 'metric', metric_table, controller, application, 'MetricData', starttimeinmillis
    FROM (SELECT *, split(metricpath, '|') AS words FROM metric_json_ingest)
    JOIN apps USING (controller, application)
    WHERE all_metrics OR list_contains(
        [[if(word = '*', words[i], word) FOR word, i IN split(pattern, '|')]
         FOR pattern IN metrics],
        words)
    UNION ALL
    SELECT 'event', event_table, controller, application, 'EventData', eventtime
    FROM (SELECT *, type AS event_type FROM event_json_ingest)
    JOIN event_type_select USING (controller, application, event_type)
    JOIN apps USING (controller, application)
    WHERE list_contains(if(len(given) > 0, given, ['INFO', 'WARN', 'ERROR']), severity)
)
SELECT family, target_table, count(*) AS row_count,
       min(time_ms) AS oldest_ms, max(time_ms) AS newest_ms
FROM wanted JOIN window_plan USING (controller, application, datatype)
WHERE time_ms >= start_ms AND time_ms < end_ms GROUP BY ALL
