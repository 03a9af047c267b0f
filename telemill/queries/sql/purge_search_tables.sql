-- uses: result_rows
WITH judged AS (
    SELECT account, search_name, unnest(['older', 'newer']) AS direction,
           unnest([least(window_start, window_end) < TIMESTAMPTZ '2025-03-15 00:00:00Z',
                   greatest(window_start, window_end) > TIMESTAMPTZ '2025-03-15 00:00:00Z']) AS goes
    FROM result_rows
)
SELECT direction, account, search_name,
       count(*) FILTER (goes) AS purged, count(*) FILTER (NOT goes) AS kept
FROM judged GROUP BY ALL
