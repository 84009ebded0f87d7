-- uses: country_redemption_summary, earlier_member_feed, earlier_redemption_feed
WITH stored AS (
    WITH raw_member_feed AS (FROM earlier_member_feed),
    raw_redemption_feed AS (FROM earlier_redemption_feed)
    FROM (${country_redemption_summary})
),
sides AS (
    SELECT *, true AS is_before FROM stored
    UNION ALL
    SELECT *, false FROM country_redemption_summary
)
SELECT
    member_country, partner, partner_type, redemption_status,
    max(if(is_before, total_transactions, 0)) AS transactions_before,
    max(if(is_before, 0, total_transactions)) AS transactions_after,
    max(if(is_before, unique_redeeming_members, 0)) AS members_before,
    max(if(is_before, 0, unique_redeeming_members)) AS members_after,
    max(if(is_before, total_miles_redeemed, 0)) AS miles_before,
    max(if(is_before, 0, total_miles_redeemed)) AS miles_after,
    max(if(is_before, stale_member_txn_count, 0)) AS stale_txns_before,
    max(if(is_before, 0, stale_member_txn_count)) AS stale_txns_after
FROM sides
GROUP BY ALL
