-- uses: stage_redemptions
SELECT
    partner,
    CASE
        WHEN age > 90 THEN '91+'
        WHEN age > 60 THEN '61-90'
        WHEN age > 30 THEN '31-60'
        WHEN age >= 0 THEN '0-30'
        ELSE 'future'
    END AS age_band,
    count(*) AS transactions,
    count(DISTINCT member_id) AS members,
    sum(miles_redeemed)::BIGINT AS pending_miles,
    min(txn_date) AS oldest_txn_date
FROM (SELECT *, DATE '2025-01-15' - txn_date AS age FROM stage_redemptions)
WHERE status = 'PENDING'
GROUP BY ALL
