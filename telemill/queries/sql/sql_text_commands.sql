-- uses: event_load, metric_load
WITH e AS (
    SELECT count(*) AS loaded, count(*) FILTER (severity = 'warn') AS lower_case,
           count(*) FILTER (stays) AS usual, count(subtype) FILTER (stays) AS described
    FROM (SELECT *, coalesce(severity IN ('warn', 'INFO', 'WARN', 'ERROR'), true) AS stays
          FROM event_load)
), m AS (
    SELECT count(*) AS loaded, count(sum) AS summed,
           count(*) FILTER (sum IS NOT NULL OR value IS NOT NULL AND count IS NOT NULL) AS mended
    FROM metric_load
)
SELECT step[1] AS statement_no, step[2] AS ok, step[3] AS affected, step[4] AS rows_after
FROM (
    SELECT unnest([
        (1, true, e.lower_case, e.loaded), (2, true, e.loaded - e.usual, e.usual),
        (3, true, e.usual, e.usual), (4, true, e.usual - e.described, e.described),
        (5, true, m.loaded - m.summed, m.loaded), (6, true, m.loaded - m.mended, m.mended),
        (7, false, 0, m.mended), (8, true, m.mended, 0),
        (9, true, e.described, NULL), (10, false, 0, NULL)]) AS step
    FROM e, m
)
