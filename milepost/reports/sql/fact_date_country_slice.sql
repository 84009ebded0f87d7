-- uses: member_redemption_fact
SELECT
    txn_id, txn_date, member_country, member_id, member_tier_name, partner, partner_type,
    redemption_status, miles_redeemed, was_stale_at_redemption
FROM member_redemption_fact
WHERE member_country = 'IND' AND txn_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
