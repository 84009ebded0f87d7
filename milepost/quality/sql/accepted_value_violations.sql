-- uses: type_member_rows, type_redemption_rows
WITH unknown (table_name, column_name, bad_value, source_file_name, ingestion_timestamp) AS (
    SELECT 'raw_member_feed', 'tier_code', tier_code, source_file_name, ingestion_timestamp
    FROM type_member_rows
    WHERE tier_code NOT IN ('BRZ', 'SLV', 'GLD', 'PLT')
    UNION ALL
    SELECT 'raw_member_feed', 'is_active', is_active, source_file_name, ingestion_timestamp
    FROM type_member_rows
    WHERE is_active NOT IN ('A', 'I')
    UNION ALL
    SELECT 'raw_redemption_feed', 'status', status, source_file_name, ingestion_timestamp
    FROM type_redemption_rows
    WHERE status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')
)
SELECT
    table_name, column_name, bad_value,
    count(*) AS row_count,
    count(DISTINCT source_file_name) AS file_count,
    min(ingestion_timestamp) AS first_ingested,
    max(ingestion_timestamp) AS last_ingested
FROM unknown
GROUP BY ALL
