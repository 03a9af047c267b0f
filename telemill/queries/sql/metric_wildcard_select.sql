-- uses: real_metric_docs
WITH patterns AS (
    SELECT DISTINCT unnest(rule.metrics) AS pattern
    FROM (SELECT unnest(app_rules) AS rule FROM export_config)
)
SELECT pattern, controller, application, metric_path, count(*) AS documents,
       sum(coalesce(len(metric_values), 0))::BIGINT AS value_count
FROM (SELECT *, split(metric_path, '|') AS words FROM real_metric_docs)
JOIN patterns ON words = [if(word = '*', words[i], word) FOR word, i IN split(pattern, '|')]
GROUP BY ALL
