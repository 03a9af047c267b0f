-- uses: first_events
SELECT controller, event_id, doc_id, application, event_time, event_type, severity, summary
FROM first_events
