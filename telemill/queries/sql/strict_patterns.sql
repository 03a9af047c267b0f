-- The inner-vertex patterns of every application and, with null owner, of the catalogue.
-- uses: listed_names, catalogue_entries
WITH paths AS (
    SELECT controller, application, split(rtrim(metric_path, '|'), '|') AS words, entry_id
    FROM listed_names
    UNION ALL
    SELECT NULL, NULL, split(rtrim(pattern, '|'), '|'), line_no FROM catalogue_entries
), vertices AS (
    SELECT controller, application, place, word, arg_min(words, entry_id) AS earliest
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM paths)
    WHERE place > 1 AND NOT contains(word, '*')
    GROUP BY ALL HAVING min(len(words)) > place
)
SELECT DISTINCT controller, application,
       array_to_string(earliest[:place - 1] || ['*'] || earliest[place + 1:], '|') AS pattern
FROM vertices
