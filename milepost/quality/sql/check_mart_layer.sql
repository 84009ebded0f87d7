-- uses: route_members_by_country, member_redemption_fact, country_redemption_summary
WITH tested AS (
    SELECT country_table AS table_name, to_json(t) AS fields FROM route_members_by_country t
    UNION ALL
    SELECT 'fct_member_redemptions', to_json(t) FROM member_redemption_fact t
    UNION ALL
    SELECT 'agg_country_redemption_summary', to_json(t) FROM country_redemption_summary t
),
declared (table_name, test, names, accepted) AS (
    SELECT country_table, 'accepted_values', ['country'], [country] FROM country_table_names
    UNION ALL
    SELECT country_table, 'unique', ['member_id'], NULL FROM country_table_names
    UNION ALL
    SELECT country_table, 'not_null', ['member_id', 'country'], NULL FROM country_table_names
    UNION ALL
    VALUES
        ('fct_member_redemptions', 'unique', ['txn_id'], NULL),
        ('fct_member_redemptions', 'not_null', ['txn_id', 'member_id', 'miles_redeemed'], NULL),
        ('fct_member_redemptions', 'accepted_values', ['was_stale_at_redemption'], ['Y', 'N']),
        ('agg_country_redemption_summary', 'not_null',
         ['partner', 'total_transactions', 'total_miles_redeemed'], NULL)
    UNION ALL
    SELECT unnest(['fct_member_redemptions', 'agg_country_redemption_summary']), *
    FROM (
        VALUES
            ('not_null', ['partner_type', 'redemption_status', 'member_country'], NULL),
            ('accepted_values', ['partner_type'], ['INTERNAL', 'ALLIANCE_PARTNER']),
            ('accepted_values', ['redemption_status'], ['COMPLETED', 'PENDING', 'CANCELLED']),
            ('accepted_values', ['member_country'], ['USA', 'IND', 'CAN', 'AUS', 'PHL'])
    )
),
tests AS (SELECT table_name, test, unnest(names) AS column_name, accepted FROM declared)
FROM (${column_test_outcomes})
