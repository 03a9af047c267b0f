-- The nodes of every listing row; of those sharing an id, the first.
SELECT listing_id, node.tier_id, node.id AS node_id, node.name AS node_name, node.machine_name
FROM (SELECT *, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place FROM app_listing)
WHERE node.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, node.id ORDER BY place) = 1
