-- uses: event_table_rows
SELECT controller, application, event_id AS id, event_time AS eventtime, event_type AS type,
       sub_type AS subtype, severity, summary, entity.entity_id AS triggeredentityid,
       entity.name AS triggeredentityname, entity.entity_type AS triggeredentitytype,
       epoch_ms(event_time) AS eventtimestamp
FROM event_table_rows
