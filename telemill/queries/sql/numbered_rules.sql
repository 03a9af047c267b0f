-- Every controller's application rules with their position.
SELECT controller, rule_no::INT AS rule_no, rule.*
FROM (
    SELECT source_name AS controller, unnest(app_rules) AS rule,
           generate_subscripts(app_rules, 1) AS rule_no
    FROM export_config WHERE kind = 'controller'
)
