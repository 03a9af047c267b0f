-- uses: json_documents, call_answers
WITH lines AS (
    SELECT response_id, doc_no, doc, unnest(doc -> '$.results[*]') AS line,
           generate_subscripts(doc -> '$.results[*]', 1)::INT AS row_no
    FROM json_documents SEMI JOIN call_answers USING (response_id)
    WHERE kind = 'search' AND (doc ->> 'error') IS NULL
      AND (doc ->> 'moreData') IS DISTINCT FROM 'true'
), cells AS (
    SELECT *, unnest(line -> '$[*]') AS cell, generate_subscripts(line -> '$[*]', 1)::INT AS cell_no
    FROM lines
)
SELECT response_id, doc_no, row_no, cell_no, (doc -> '$.fields[*]')[cell_no] ->> 'label' AS label,
       CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(cell) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(cell), 'NULL')) END AS json_type,
       if(json_type = 'number', try_cast(cell ->> '$' AS DOUBLE), NULL) AS number_value,
       if(json_type = 'boolean', (cell ->> '$') = 'true', NULL) AS boolean_value,
       if(json_type = 'string', cell ->> '$', NULL) AS text_value
FROM cells
