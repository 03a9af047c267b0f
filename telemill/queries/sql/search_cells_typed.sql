-- uses: result_cells
SELECT page_id, row_no::INT AS row_no, field_no::INT AS field_no, label,
       if(declared_type = 'bigint', as_long, NULL) AS long_value,
       if(declared_type = 'double', as_double, NULL) AS double_value,
       if(declared_type = 'boolean', as_boolean, NULL) AS boolean_value,
       if(declared_type = 'timestamp', as_timestamp, NULL) AS timestamp_value,
       if(declared_type = 'string', as_text, NULL) AS text_value,
       cell IS NOT NULL AND long_value IS NULL AND double_value IS NULL AND boolean_value IS NULL
           AND timestamp_value IS NULL AND text_value IS NULL AS unfit
FROM result_cells
