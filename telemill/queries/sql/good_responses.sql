-- The successful responses whose payload is an array of objects with rightly typed known keys.
-- Every node of a payload is checked against the type that its path requires.
WITH value_keys(key, required) AS (
    SELECT unnest(['.startTimeInMillis', '.occurrences', '.current', '.min', '.max', '.count',
                   '.sum', '.value']), 'long'
    UNION ALL VALUES ('', 'OBJECT'), ('.useRange', 'BOOLEAN'), ('.standardDeviation', 'number')
), entity_keys(key, required) AS (
    VALUES ('', 'OBJECT'), ('.entityId', 'long'), ('.entityType', 'VARCHAR'), ('.name', 'VARCHAR')
), known(kind, key, required) AS (
    SELECT 'metric', unnest(['metricName', 'metricPath', 'frequency']), 'VARCHAR'
    UNION ALL SELECT 'metric', 'metricValues[]' || key, required FROM value_keys
    UNION ALL SELECT 'baseline', unnest(['metricName', 'frequency']), 'VARCHAR'
    UNION ALL SELECT 'baseline', 'dataTimeslices[].metricValue' || key, required FROM value_keys
    UNION ALL SELECT 'event', unnest(['type', 'subType', 'severity', 'summary']), 'VARCHAR'
    UNION ALL SELECT 'event', unnest(['triggeredEntity', 'affectedEntities[]']) || key, required
              FROM entity_keys
    UNION ALL SELECT 'search', unnest(['error', 'fields[].label', 'fields[].field',
                                       'fields[].type', 'fields[].aggregation']), 'VARCHAR'
    UNION ALL SELECT 'search', unnest(['fields', 'results', 'results[]']), 'ARRAY'
    UNION ALL VALUES
        ('metric', 'metricId', 'long'), ('metric', 'metricValues', 'ARRAY'),
        ('baseline', 'metricId', 'long'), ('baseline', 'granularityMinutes', 'int'),
        ('baseline', 'dataTimeslices', 'ARRAY'), ('baseline', 'dataTimeslices[]', 'OBJECT'),
        ('baseline', 'dataTimeslices[].startTime', 'long'),
        ('event', 'id', 'long'), ('event', 'eventTime', 'long'),
        ('event', 'affectedEntities', 'ARRAY'),
        ('search', 'moreData', 'BOOLEAN'), ('search', 'total', 'long'),
        ('search', 'fields[]', 'OBJECT')
), arrays AS MATERIALIZED (
    SELECT * FROM (SELECT *, try_cast(payload AS JSON) AS body FROM raw_responses)
    WHERE http_status = 200 AND kind IN (SELECT kind FROM known) AND json_type(body) = 'ARRAY'
), nodes AS (
    SELECT response_id, kind, node.type, node.value::VARCHAR AS text,
           regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g') AS place
    FROM arrays, json_tree(body) node
), faults AS (
    SELECT response_id FROM nodes WHERE place = '$[]' AND type <> 'OBJECT'
    UNION
    SELECT response_id FROM nodes JOIN known ON known.kind = nodes.kind AND place = '$[].' || key
    WHERE type <> 'NULL' AND NOT CASE required
        WHEN 'long' THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'int' THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INT) IS NOT NULL
        WHEN 'number' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE type = required END
)
SELECT * FROM arrays ANTI JOIN faults USING (response_id)
