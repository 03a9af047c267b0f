-- The rows of all four families that an export would load if it had no windows.
-- uses: routed_metrics, routed_baselines, routed_events, routed_pages, result_rows
SELECT 'metric' AS family, * EXCLUDE (stored, texts), time_ms AS until_ms FROM routed_metrics
UNION ALL SELECT 'baseline', * EXCLUDE (stored, texts), time_ms FROM routed_baselines
UNION ALL SELECT 'event', * EXCLUDE (stored, texts), time_ms FROM routed_events
UNION ALL SELECT 'search', routed_pages.* EXCLUDE (page_id)
          FROM routed_pages JOIN result_rows USING (page_id)
