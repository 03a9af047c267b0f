-- uses: event_load
SELECT * FROM event_load WHERE eventtimestamp <= TIMESTAMP '2025-03-21'
