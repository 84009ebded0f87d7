-- uses: stage_redemptions, earlier_redemption_feed
WITH stored AS (
    WITH raw_redemption_feed AS (FROM earlier_redemption_feed) FROM (${stage_redemptions})
)
SELECT
    new.*,
    CASE
        WHEN stored.txn_id IS NULL THEN 'INSERTED'
        WHEN new.ingestion_timestamp >= TIMESTAMP '2024-10-01' THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS change,
    stored.status AS previous_status,
    stored.miles_redeemed AS previous_miles_redeemed
FROM stage_redemptions new
LEFT JOIN stored ON stored.txn_id = new.txn_id
