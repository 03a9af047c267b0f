-- uses: application_resolve, numbered_rules
WITH catalogue AS (
    SELECT event_type, min(line_no)::INT AS line_no
    FROM (SELECT upper(trim(unnest(text_lines), ' ')) AS event_type,
                 generate_subscripts(text_lines, 1) AS line_no
          FROM export_config WHERE source_name = 'event_types')
    WHERE event_type <> '' GROUP BY ALL
), wishes AS (
    SELECT controller, application,
           [upper(trim(t, ' ')) FOR t IN split(coalesce(include_events, ''), ',')
            IF trim(t, ' ') <> ''] AS included,
           [upper(trim(t, ' ')) FOR t IN split(coalesce(exclude_events, ''), ',')] AS excluded
    FROM application_resolve app JOIN numbered_rules USING (controller, rule_no)
    WHERE app.all_events
)
SELECT controller, application, event_type, line_no
FROM wishes
JOIN catalogue ON (len(included) = 0 OR list_contains(included, event_type))
              AND NOT list_contains(excluded, event_type)
