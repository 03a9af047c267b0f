-- uses: first_events, listed_tiers, listed_nodes
WITH models AS (
    SELECT controller, app_name AS application, max(listing_id) AS listing_id
    FROM app_listing GROUP BY ALL
), mentions AS (
    SELECT *, unnest(list_prepend(triggered_entity, affected_entities)) AS entity
    FROM first_events JOIN models USING (controller, application)
), traced AS (
    SELECT *, CASE entity.entity_type WHEN 'TIER' THEN entity.entity_id WHEN 'NODE' THEN (
        SELECT tier_id FROM listed_nodes node
        WHERE node.listing_id = mentions.listing_id AND node_id = entity.entity_id) END AS tier_id
    FROM mentions
)
SELECT controller, application, tier_id, epoch_ms(event_time)::DATE AS day, tier_name,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (severity = 'ERROR') AS error_count
FROM traced JOIN listed_tiers USING (listing_id, tier_id) GROUP BY ALL
