SELECT page_id, fetch_id, account, search_name,
       CASE WHEN error_text IS NOT NULL THEN 'error'
            WHEN more_data AND NOT scroll_mode THEN 'superseded'
            WHEN results IS NULL THEN 'no_results' ELSE 'load' END AS verdict,
       if(verdict = 'load', list_count(results), 0)::INT AS row_count
FROM search_pages
