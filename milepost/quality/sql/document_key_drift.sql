WITH documents AS (FROM raw_redemption_feed_hist WHERE json_valid(raw_payload)),
objects AS (
    SELECT 'document' AS key_level, raw_payload::JSON AS holder, ingestion_timestamp FROM documents
    UNION ALL
    SELECT 'element', unnest(raw_payload -> '$.redemptions[*]'), ingestion_timestamp FROM documents
),
entries AS (
    SELECT
        key_level, ingestion_timestamp,
        unnest(json_keys(holder)) AS key_name,
        unnest(json_type(holder, '$.*')) AS kind
    FROM objects
    WHERE json_type(holder) = 'OBJECT'
)
SELECT
    key_level, key_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS occurrences,
    min(ingestion_timestamp) AS first_ingested,
    max(ingestion_timestamp) AS last_ingested,
    if(key_level = 'document',
       key_name IN ('member_id', 'feed_date', 'redemptions'),
       key_name IN ('txn_id', 'txn_date', 'partner', 'miles_redeemed', 'status')) AS is_expected
FROM entries
GROUP BY ALL
