-- Every cell of the loadable pages, with what it would be as each of the column types.
-- uses: result_rows, page_fields
SELECT page_id, account, search_name, window_start, window_end, row_no, field_no, label,
       column_type AS declared_type, field_no = list_position(labels, label) AS first_of_label,
       cells[field_no] AS cell,
       if(regexp_full_match(cell, '-?\d+'), try_cast(cell AS BIGINT), NULL) AS as_long,
       if(regexp_full_match(cell, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
          AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS as_double,
       CASE cell WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
       if(regexp_full_match(cell, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z'),
          try_strptime(cell, '%Y-%m-%dT%H:%M:%S.%gZ'), NULL) AS as_timestamp,
       left(cell, 120) AS as_text
FROM result_rows JOIN page_fields USING (page_id, account, search_name)
