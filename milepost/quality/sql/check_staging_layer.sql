-- uses: stage_members, stage_redemptions
WITH tested AS (
    SELECT 'stg_members' AS table_name, to_json(t) AS fields FROM stage_members t
    UNION ALL
    SELECT 'stg_redemptions', to_json(t) FROM stage_redemptions t
),
tests AS (
    SELECT table_name, test, unnest(names) AS column_name, accepted
    FROM (
        VALUES
            ('stg_members', 'unique', ['member_id'], NULL),
            ('stg_members', 'not_null',
             ['member_id', 'member_name', 'enrollment_date', 'tier_code', 'country', 'is_active',
              'ingestion_timestamp', 'source_file_name', 'source_file_row_number'], NULL),
            ('stg_members', 'accepted_values', ['tier_code'], ['BRZ', 'SLV', 'GLD', 'PLT']),
            ('stg_members', 'accepted_values', ['country'], ['USA', 'IND', 'CAN', 'AUS', 'PHL']),
            ('stg_members', 'accepted_values', ['is_active'], ['A', 'I']),
            ('stg_members', 'accepted_values', ['stale_member'], ['Y', 'N']),
            ('stg_redemptions', 'unique', ['txn_id'], NULL),
            ('stg_redemptions', 'not_null',
             ['txn_id', 'member_id', 'txn_date', 'miles_redeemed', 'status', 'ingestion_timestamp',
              'source_file_name'], NULL),
            ('stg_redemptions', 'accepted_values', ['status'],
                ['COMPLETED', 'PENDING', 'CANCELLED'])
    ) declared (table_name, test, names, accepted)
)
FROM (${column_test_outcomes})
