-- uses: member_redemption_fact, profiles_in_force
SELECT
    txn_id, fact.member_id, txn_date, miles_redeemed,
    country AS country_at_txn, tier_code AS tier_at_txn, last_flight_date AS last_flight_at_txn,
    ['N', 'Y'][1 + (txn_date - last_flight_date > 90)::INTEGER] AS stale_at_txn,
    member_country AS current_country
FROM member_redemption_fact fact
ASOF LEFT JOIN profiles_in_force known
    ON known.member_id = fact.member_id AND (txn_date + 1)::TIMESTAMP > known.since
