-- The tiers of every listing row; of those sharing an id, the first.
SELECT listing_id, tier.id AS tier_id, tier.name AS tier_name
FROM (SELECT *, unnest(tiers) AS tier, generate_subscripts(tiers, 1) AS place FROM app_listing)
WHERE tier.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, tier.id ORDER BY place) = 1
