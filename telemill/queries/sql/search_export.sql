-- uses: result_cells, due_pages, named_columns
SELECT target_table, window_start AS starttimestamp, window_end AS endtimestamp, column_name,
       if(column_type = 'bigint', as_long, NULL) AS long_value,
       if(column_type = 'double', as_double, NULL) AS double_value,
       if(column_type = 'boolean', as_boolean, NULL) AS boolean_value,
       if(column_type = 'timestamp', as_timestamp, NULL) AS timestamp_value,
       if(column_type = 'string', as_text, NULL) AS text_value
FROM result_cells JOIN due_pages USING (page_id) JOIN named_columns USING (label)
WHERE owner = [target_table] AND first_of_label
  AND (long_value IS NOT NULL OR double_value IS NOT NULL OR boolean_value IS NOT NULL
       OR timestamp_value IS NOT NULL OR text_value IS NOT NULL)
