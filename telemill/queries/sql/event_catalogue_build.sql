-- uses: application_resolve, numbered_rules, window_plan
WITH typed AS (
    SELECT *, upper(trim(event_type, ' ')) AS kind FROM event_docs WHERE kind <> ''
), built AS (
    SELECT kind, count(DISTINCT (controller, event_id)) AS events,
           min(event_time) AS first_ms, max(event_time) AS last_ms
    FROM typed GROUP BY kind
), written AS (
    SELECT DISTINCT kind, true AS listed
    FROM (SELECT upper(trim(unnest(text_lines), ' ')) AS kind
          FROM export_config WHERE source_name = 'event_types')
    WHERE kind <> ''
), wishes AS (
    SELECT controller, application, start_ms, end_ms,
           [[upper(trim(t, ' ')) FOR t IN split(coalesce(given, ''), ',') IF trim(t, ' ') <> '']
            FOR given IN [include_events, exclude_events, severities]] AS lists
    FROM application_resolve app JOIN numbered_rules USING (controller, rule_no)
    JOIN window_plan USING (controller, application)
    WHERE app.all_events AND datatype = 'EventData'
), loaded AS (
    SELECT kind, count(*) AS exported
    FROM typed JOIN wishes USING (controller, application)
    WHERE event_type = kind AND event_time >= start_ms AND event_time < end_ms
      AND (len(lists[1]) = 0 OR list_contains(lists[1], kind)) AND NOT list_contains(lists[2], kind)
      AND list_contains(if(len(lists[3]) > 0, lists[3], ['INFO', 'WARN', 'ERROR']), severity)
    GROUP BY kind
)
SELECT kind AS event_type,
       CASE WHEN listed IS NULL THEN 'new' WHEN events IS NULL THEN 'unseen' ELSE 'known' END
           AS status,
       coalesce(events, 0) AS events, first_ms, last_ms, coalesce(exported, 0) AS exported
FROM built FULL JOIN written USING (kind) LEFT JOIN loaded USING (kind)
