-- The loadable pages of configured searches, with their table.
-- uses: loadable_pages, account_searches, account_hosts
SELECT target_table, host AS controller, account AS application, 'AnalyticsData' AS datatype,
       epoch_us(window_start) // 1000 AS time_ms, epoch_us(window_end) // 1000 AS until_ms, page_id
FROM loadable_pages
JOIN account_searches USING (account, search_name)
JOIN account_hosts USING (account)
