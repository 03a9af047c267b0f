-- The usable lines of the path catalogue.
SELECT line_no::INT AS line_no, split(line, ',')[1] AS path_group, split(line, ',')[2] AS pattern
FROM (SELECT unnest(text_lines) AS line, generate_subscripts(text_lines, 1) AS line_no
      FROM export_config WHERE source_name = 'path_catalogue')
WHERE line_no > 1 AND pattern <> ''
