WITH RECURSIVE pages AS (
    SELECT *, if(error_text IS NULL, coalesce(list_count(results), 0), 0) AS page_rows
    FROM search_pages WHERE scroll_mode
    QUALIFY row_number() OVER (PARTITION BY fetch_id, sent_scroll_id ORDER BY page_id) = 1
), walks(fetch_id, page_ids, row_count, error_text, more_data, scroll_id) AS (
    SELECT fetch_id, [page_id], page_rows, error_text, more_data, scroll_id
    FROM pages WHERE sent_scroll_id IS NULL
    UNION ALL
    SELECT page.fetch_id, list_append(page_ids, page_id), row_count + page_rows,
           page.error_text, page.more_data, page.scroll_id
    FROM walks
    JOIN pages page ON page.fetch_id = walks.fetch_id AND sent_scroll_id = walks.scroll_id
    WHERE walks.error_text IS NULL AND walks.more_data AND NOT list_contains(page_ids, page_id)
), chains AS (
    SELECT DISTINCT ON (fetch_id) * FROM walks ORDER BY len(page_ids) DESC
)
SELECT fetch_id, coalesce(page_ids, []) AS page_ids, coalesce(row_count, 0) AS row_count,
       CASE WHEN page_ids IS NULL THEN 'no_start' WHEN error_text IS NOT NULL THEN 'error'
            WHEN NOT more_data THEN 'complete'
            WHEN list_contains(cursors, scroll_id) THEN 'loop' ELSE 'broken' END AS status
FROM (SELECT fetch_id, list(sent_scroll_id) AS cursors FROM pages GROUP BY ALL)
LEFT JOIN chains USING (fetch_id)
