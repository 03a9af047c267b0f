-- uses: routed_rows
SELECT family, target_table, left(controller, 50) AS controller,
       left(application, 50) AS application, count(*) AS row_count,
       min(time_ms) AS oldest_ms, max(time_ms) AS newest_ms
FROM routed_rows WHERE family <> 'search' GROUP BY 1, 2, 3, 4
