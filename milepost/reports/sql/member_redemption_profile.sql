-- uses: stage_redemptions
WITH favourites AS (
    SELECT DISTINCT ON (member_id) member_id, upper(partner) AS top_partner
    FROM stage_redemptions
    WHERE status = 'COMPLETED' AND partner <> ''
    GROUP BY member_id, top_partner
    ORDER BY member_id, sum(miles_redeemed) DESC, top_partner
)
SELECT
    member_id, country, tier_code, stale_member,
    count(txn_id) AS transactions,
    sum(if(status = 'COMPLETED', miles_redeemed, 0))::BIGINT AS completed_miles,
    sum(if(status = 'PENDING', miles_redeemed, 0))::BIGINT AS pending_miles,
    sum(if(status = 'CANCELLED', miles_redeemed, 0))::BIGINT AS cancelled_miles,
    min(txn_date) FILTER (status = 'COMPLETED') AS first_txn_date,
    max(txn_date) FILTER (status = 'COMPLETED') AS last_txn_date,
    top_partner
FROM stage_members
LEFT JOIN stage_redemptions USING (member_id)
LEFT JOIN favourites USING (member_id)
GROUP BY ALL
