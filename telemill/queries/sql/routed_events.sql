-- The event rows that an export would load if it had no windows.
-- uses: event_table_rows, event_type_select, application_resolve, numbered_rules
WITH wishes AS (
    SELECT controller, application, app.event_table,
           [upper(trim(s, ' ')) FOR s IN split(severities, ',') IF trim(s, ' ') <> ''] AS given
    FROM application_resolve app JOIN numbered_rules USING (controller, rule_no)
)
SELECT event_table AS target_table, controller, application, 'EventData' AS datatype,
       event_time AS time_ms, stored, texts
FROM event_table_rows
JOIN event_type_select USING (controller, application, event_type)
JOIN wishes USING (controller, application)
WHERE list_contains(if(len(given) > 0, given, ['INFO', 'WARN', 'ERROR']), severity)
