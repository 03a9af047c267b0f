-- uses: due_rows
SELECT family, target_table, epoch_ms(time_ms)::DATE AS day, count(*) AS row_count
FROM due_rows GROUP BY ALL
