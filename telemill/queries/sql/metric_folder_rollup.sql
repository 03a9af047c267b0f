-- uses: current_points
SELECT controller, application, array_to_string(words[:depth], '|') AS folder, words[-1] AS leaf,
       count(DISTINCT metric_id) AS series, sum(count)::BIGINT AS observations,
       sum(sum)::DOUBLE AS total, sum(sum) / sum(count) AS mean
FROM (SELECT *, unnest(range(1, len(words))) AS depth
      FROM (SELECT *, split(metric_path, '|') AS words FROM current_points))
WHERE count > 0 AND sum IS NOT NULL GROUP BY ALL
