-- uses: event_load
SELECT * EXCLUDE (hit)
       REPLACE (if(hit, 'RECLASSIFIED', subtype) AS subtype, if(hit, 'ERROR', severity) AS severity)
FROM (SELECT *, type = 'REQUEST_HUNG' AND severity <> 'ERROR' AS hit FROM event_load)
