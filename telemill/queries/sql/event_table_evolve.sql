-- uses: event_table_rows
SELECT stored.* REPLACE (NULL AS subtype, left(summary, 60) AS summary,
                         left(entity.name, 240) AS triggeredentityname), doc_id
FROM event_table_rows WHERE fetched_at < TIMESTAMPTZ '2025-03-16 00:00:00Z'
UNION ALL
SELECT stored.*, NULL FROM event_table_rows WHERE fetched_at >= TIMESTAMPTZ '2025-03-16 00:00:00Z'
