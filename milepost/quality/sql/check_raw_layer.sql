WITH tested AS (
    SELECT 'raw_redemption_feed' AS table_name, to_json(t) AS fields FROM raw_redemption_feed t
    UNION ALL
    SELECT 'country_mapping', to_json(t) FROM country_mapping t
),
tests AS (
    SELECT table_name, test, unnest(names) AS column_name, accepted
    FROM (
        VALUES
            ('raw_redemption_feed', 'unique', ['txn_id'], NULL),
            ('raw_redemption_feed', 'not_null',
             ['txn_id', 'member_id', 'ingestion_timestamp', 'source_file_name'], NULL),
            ('country_mapping', 'unique', ['raw_country_code'], NULL),
            ('country_mapping', 'not_null',
             ['raw_country_code', 'standard_country_code', 'country_name'], NULL),
            ('country_mapping', 'accepted_values', ['standard_country_code'],
             ['USA', 'IND', 'CAN', 'AUS', 'PHL'])
    ) declared (table_name, test, names, accepted)
)
FROM (${column_test_outcomes})
