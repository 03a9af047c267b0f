-- uses: listed_tiers, listed_nodes
WITH members AS (
    SELECT listing_id, listed_tiers.tier_id, tier_name, node_id, node_name, machine_name
    FROM listed_nodes LEFT JOIN listed_tiers USING (listing_id, tier_id)
    UNION ALL BY NAME
    SELECT * FROM listed_tiers ANTI JOIN listed_nodes USING (listing_id, tier_id)
)
SELECT controller, app_id, app_name, tier_id, tier_name, node_id, node_name, machine_name
FROM app_listing LEFT JOIN members USING (listing_id)
WHERE listing_id IN (SELECT max(listing_id) FROM app_listing GROUP BY controller, app_id)
