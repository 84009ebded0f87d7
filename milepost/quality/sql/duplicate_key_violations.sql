WITH keyed AS (
    SELECT
        'raw_redemption_feed' AS table_name, txn_id AS key_value, ingestion_timestamp,
        source_file_name,
        [member_id, feed_date, txn_date, partner, miles_redeemed, status] AS content
    FROM raw_redemption_feed
    UNION ALL
    SELECT
        'raw_member_feed', member_id, ingestion_timestamp, source_file_name,
        [member_name, enrollment_date, last_flight_date, tier_code, agent_name, state, country,
         post_code, dob, is_active]
    FROM raw_member_feed
)
SELECT
    table_name, key_value,
    count(*) AS row_count,
    count(DISTINCT source_file_name) AS file_count,
    count(DISTINCT content) AS version_count,
    min(ingestion_timestamp) AS first_ingested,
    max(ingestion_timestamp) AS last_ingested
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
