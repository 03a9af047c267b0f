-- uses: event_table_rows
SELECT stored.* FROM event_table_rows
