-- uses: baseline_table_rows
SELECT stored.* FROM baseline_table_rows
