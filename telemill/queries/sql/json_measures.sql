-- The non-null values in metric and baseline objects, as table columns.
-- uses: json_documents
WITH items AS (
    SELECT *, unnest(list) AS item, generate_subscripts(list, 1)::INT AS item_no
    FROM (SELECT *, if(kind = 'metric', doc -> '$.metricValues[*]', doc -> '$.dataTimeslices[*]')
                 AS list
          FROM json_documents WHERE kind IN ('metric', 'baseline'))
), located AS (
    SELECT *, if(kind = 'metric', item, item -> 'metricValue') AS v,
           (item ->> if(kind = 'metric', 'startTimeInMillis', 'startTime'))::BIGINT AS ms
    FROM items
)
SELECT kind, doc, response_id, doc_no, item_no, controller, application,
       doc ->> 'metricName' AS metricname, doc ->> 'metricPath' AS metricpath,
       doc ->> 'frequency' AS frequency,
       try_cast(doc ->> 'granularityMinutes' AS INT) AS granularityminutes,
       (v ->> 'useRange')::BOOLEAN AS userange, (doc ->> 'metricId')::BIGINT AS metricid,
       ms AS starttimeinmillis, (v ->> 'occurrences')::BIGINT AS occurrences,
       (v ->> 'current')::BIGINT AS currentvalue, (v ->> 'min')::BIGINT AS min,
       (v ->> 'max')::BIGINT AS max, (v ->> 'count')::BIGINT AS count,
       (v ->> 'sum')::BIGINT AS sum, (v ->> 'value')::BIGINT AS value,
       (v ->> 'standardDeviation')::DOUBLE AS standarddeviation, epoch_ms(ms) AS starttimestamp
FROM located
WHERE json_type(v) = 'OBJECT'
  AND (kind = 'baseline' OR metricname IS DISTINCT FROM 'METRIC DATA NOT FOUND')
