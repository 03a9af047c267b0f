-- uses: listed_names
WITH forms AS (
    SELECT DISTINCT controller, application, metric_path,
           array_to_string(words[:place - 1] || ['*'] || words[place + 1:], '|') AS form
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM listed_names)
    WHERE place > 1
), picks AS (
    SELECT controller, application, metric_path, first(form ORDER BY size DESC, form) AS form
    FROM (SELECT *, count(*) OVER (PARTITION BY controller, application, form) AS size FROM forms)
    WHERE size > 1 GROUP BY ALL
)
SELECT controller, application, coalesce(form, metric_path) AS pattern, count(*) AS name_count
FROM listed_names LEFT JOIN picks USING (controller, application, metric_path)
GROUP BY ALL
