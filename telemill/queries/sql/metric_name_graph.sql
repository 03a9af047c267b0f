-- uses: listed_names
WITH paths AS (
    SELECT controller, application, split(rtrim(metric_path, '|'), '|') AS parts,
           min(entry_id) AS entry_id
    FROM listed_names WHERE rtrim(metric_path, '|') <> '' GROUP BY ALL
)
SELECT controller, application, (place - 1)::INT AS position, word,
       count(*) FILTER (place > 1) AS in_edges, count(*) FILTER (place < len(parts)) AS out_edges,
       count(DISTINCT parts[place + 1]) AS next_words, min(entry_id) AS first_entry_id
FROM (SELECT *, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM paths)
GROUP BY ALL
