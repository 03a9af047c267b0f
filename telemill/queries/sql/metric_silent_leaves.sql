-- uses: listed_names, timed_values
WITH listed AS (SELECT controller, application, metric_path FROM listed_names),
delivered AS (
    SELECT controller, application, metric_path FROM timed_values WHERE metric_path IS NOT NULL
)
SELECT *, 'silent' AS status FROM (FROM listed EXCEPT FROM delivered)
UNION ALL
SELECT *, 'unlisted' FROM (FROM delivered EXCEPT FROM listed)
