-- The metric documents that the rules ask for, each once, with their table.
-- uses: real_metric_docs, application_resolve, numbered_rules
SELECT DISTINCT doc_id, controller, application, metric_id, app.metric_table
FROM real_metric_docs
JOIN application_resolve app USING (controller, application)
JOIN numbered_rules USING (controller, rule_no)
WHERE app.all_metrics OR list_contains(
    [[if(word = '*', split(metric_path, '|')[i], word) FOR word, i IN split(pattern, '|')]
     FOR pattern IN metrics],
    split(metric_path, '|'))
