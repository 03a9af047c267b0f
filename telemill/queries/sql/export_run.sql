-- uses: due_rows
SELECT family, target_table, count(*) AS row_count,
       min(time_ms) AS oldest_ms, max(until_ms) AS newest_ms
FROM due_rows GROUP BY ALL
