-- uses: listed_names, metric_compress_strict, metric_compress_covering
WITH matched AS (
    SELECT controller, application, count(DISTINCT metric_path) AS names
    FROM listed_names JOIN metric_compress_strict USING (controller, application)
    WHERE words = [if(word = '*', words[i], word) FOR word, i IN split(pattern, '|')]
    GROUP BY ALL
)
SELECT controller, application, name_count, coalesce(lossy.patterns, 0) AS strict_patterns,
       covering.patterns AS covering_patterns, name_count - coalesce(names, 0) AS strict_missed
FROM (SELECT controller, application, count(*) AS name_count FROM listed_names GROUP BY ALL)
LEFT JOIN matched USING (controller, application)
LEFT JOIN (SELECT controller, application, count(*) AS patterns
           FROM metric_compress_strict GROUP BY ALL) lossy USING (controller, application)
LEFT JOIN (SELECT controller, application, count(*) AS patterns
           FROM metric_compress_covering GROUP BY ALL) covering USING (controller, application)
