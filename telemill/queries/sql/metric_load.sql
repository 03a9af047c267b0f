-- uses: metric_table_rows
SELECT stored.* FROM metric_table_rows
