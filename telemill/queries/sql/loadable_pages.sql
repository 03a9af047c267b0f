-- The search pages that hold final results.
SELECT * FROM search_pages
WHERE error_text IS NULL AND results IS NOT NULL AND (scroll_mode OR NOT more_data)
