-- uses: stage_redemptions, stage_members
SELECT
    txn_id, member_id, feed_date, txn_date, partner,
    if(upper(partner) = 'HOMEAIR', 'INTERNAL', 'ALLIANCE_PARTNER') AS partner_type,
    miles_redeemed, status AS redemption_status, member_name, tier_code AS member_tier_code,
    MAP {'BRZ': 'Bronze', 'SLV': 'Silver', 'GLD': 'Gold', 'PLT': 'Platinum'}[tier_code]
        AS member_tier_name,
    country AS member_country, state AS member_state, is_active AS member_is_active,
    age AS member_age,
    if(age >= 60, '60+', if(age >= 40, '40-59', if(age >= 25, '25-39', 'Under 25')))
        AS member_age_group,
    enrollment_date AS member_enrollment_date, last_flight_date AS member_last_flight_date,
    (txn_date - enrollment_date)::INTEGER AS member_tenure_days_at_txn,
    (txn_date - last_flight_date)::INTEGER AS days_since_last_flight_at_txn,
    ['N', 'Y'][1 + (txn_date - last_flight_date > 90)::INTEGER] AS was_stale_at_redemption,
    stage_redemptions.ingestion_timestamp AS redemption_ingestion_timestamp
FROM stage_redemptions
JOIN stage_members USING (member_id)
