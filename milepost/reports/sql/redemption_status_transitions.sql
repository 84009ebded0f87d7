-- uses: ranked_redemptions
WITH kept AS (
    SELECT DISTINCT ON (txn_id, ingestion_timestamp) *
    FROM ranked_redemptions
    ORDER BY txn_id, ingestion_timestamp, recency
)
SELECT
    old.status AS from_status,
    new.status AS to_status,
    count(*) AS transitions,
    count(*) FILTER (new.miles_redeemed <> old.miles_redeemed) AS miles_revised,
    count(*) FILTER (new.member_id <> old.member_id) AS member_revised,
    sum(new.miles_redeemed - old.miles_redeemed)::BIGINT AS net_miles_change,
    avg(new.ingestion_timestamp::DATE - old.ingestion_timestamp::DATE) AS avg_days
FROM kept new
ASOF JOIN kept old ON old.txn_id = new.txn_id AND new.ingestion_timestamp > old.ingestion_timestamp
GROUP BY ALL
