-- uses: listed_names, catalogue_entries
SELECT line_no, path_group, pattern, controller, application, count(*) AS name_count
FROM catalogue_entries
JOIN listed_names ON words = [if(word = '*', words[i], word) FOR word, i IN split(pattern, '|')]
WHERE path_group IN ('requests', 'hosts', 'latency')
GROUP BY ALL
