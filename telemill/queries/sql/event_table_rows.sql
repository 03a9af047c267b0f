-- Each event document with the row that it becomes, as the struct `stored`.
SELECT *, {
    'controller': left(controller, 50), 'application': left(application, 50), 'id': event_id,
    'eventtime': event_time, 'type': left(event_type, 50), 'subtype': left(sub_type, 50),
    'severity': left(severity, 20), 'summary': left(summary, 120),
    'triggeredentityid': entity.entity_id, 'triggeredentityname': left(entity.name, 120),
    'triggeredentitytype': left(entity.entity_type, 120), 'eventtimestamp': epoch_ms(event_time)
} AS stored,
[('controller', controller, 50), ('application', application, 50), ('type', event_type, 50),
 ('subtype', sub_type, 50), ('severity', severity, 20), ('summary', summary, 120),
 ('triggeredentityname', entity.name, 120), ('triggeredentitytype', entity.entity_type, 120)
] AS texts
FROM (
    SELECT *, coalesce(triggered_entity, affected_entities[1],
                       {'entity_id': -1, 'entity_type': '', 'name': ''}) AS entity
    FROM event_docs
)
