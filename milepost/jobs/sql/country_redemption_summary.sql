-- uses: member_redemption_fact
SELECT
    member_country, partner, partner_type, redemption_status,
    count(DISTINCT txn_id) AS total_transactions,
    count(DISTINCT member_id) AS unique_redeeming_members,
    sum(miles_redeemed)::BIGINT AS total_miles_redeemed,
    ((200 * sum(miles_redeemed) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_miles_per_txn,
    min(miles_redeemed) AS min_miles_redeemed,
    max(miles_redeemed) AS max_miles_redeemed,
    count(*) FILTER (was_stale_at_redemption = 'Y') AS stale_member_txn_count,
    sum(if(was_stale_at_redemption = 'Y', miles_redeemed, 0))::BIGINT
        AS stale_member_miles_redeemed,
    min(txn_date) AS earliest_txn_date,
    max(txn_date) AS latest_txn_date
FROM member_redemption_fact
GROUP BY ALL
