-- The first delivery of each event.
SELECT * FROM event_docs
QUALIFY row_number() OVER (PARTITION BY controller, event_id ORDER BY fetched_at, doc_id) = 1
