-- uses: source_backlog
SELECT controller, application, datatype, start_ms,
       least(current_ms, start_ms + 14 * 86400000) AS end_ms, first_run
FROM source_backlog
