-- uses: assessed_members, assessed_redemptions
-- The rows of both feeds with their failures, and how many of those are null codes.
SELECT
    'members' AS feed, source_file_name, ingestion_timestamp, failures,
    (tier_code IS NULL)::INTEGER + (is_active IS NULL)::INTEGER AS null_codes
FROM assessed_members
UNION ALL
SELECT 'redemptions', source_file_name, ingestion_timestamp, failures, (status IS NULL)::INTEGER
FROM assessed_redemptions
