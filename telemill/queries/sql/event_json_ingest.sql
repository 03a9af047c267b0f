-- uses: json_documents, call_answers
WITH resolved AS (
    SELECT *, CASE WHEN json_type(doc -> 'triggeredEntity') = 'OBJECT' THEN doc -> 'triggeredEntity'
                   WHEN json_type(doc -> '$.affectedEntities[0]') = 'OBJECT'
                       THEN doc -> '$.affectedEntities[0]'
                   ELSE '{"entityId": -1, "name": "", "entityType": ""}'::JSON END AS entity
    FROM json_documents SEMI JOIN call_answers USING (response_id) WHERE kind = 'event'
)
SELECT response_id, doc_no, controller, application, (doc ->> 'id')::BIGINT AS id,
       (doc ->> 'eventTime')::BIGINT AS eventtime, doc ->> 'type' AS type,
       doc ->> 'subType' AS subtype, doc ->> 'severity' AS severity, doc ->> 'summary' AS summary,
       (entity ->> 'entityId')::BIGINT AS triggeredentityid,
       entity ->> 'name' AS triggeredentityname, entity ->> 'entityType' AS triggeredentitytype,
       epoch_ms(eventtime) AS eventtimestamp
FROM resolved
