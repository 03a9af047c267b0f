-- The non-null rows of the loadable pages.
-- uses: loadable_pages
SELECT * FROM (
    SELECT * EXCLUDE (results), [field.label FOR field IN result_fields] AS labels,
           unnest(results) AS cells, generate_subscripts(results, 1) AS row_no
    FROM loadable_pages
)
WHERE cells IS NOT NULL
