WITH evidence AS (
    SELECT target_table, source_file_name, log_id, rows_loaded
    FROM ingestion_logs
    WHERE target_table IN ('RAW.RAW_MEMBER_FEED', 'RAW.RAW_REDEMPTION_FEED_HIST')
    UNION ALL BY NAME
    SELECT 'RAW.RAW_MEMBER_FEED' AS target_table, source_file_name, ingestion_timestamp
    FROM raw_member_feed
    UNION ALL BY NAME
    SELECT 'RAW.RAW_REDEMPTION_FEED_HIST' AS target_table, source_file_name, ingestion_timestamp
    FROM raw_redemption_feed_hist
)
SELECT
    target_table, source_file_name,
    count(log_id) AS log_entries,
    coalesce(sum(rows_loaded), 0)::BIGINT AS rows_logged,
    count(DISTINCT ingestion_timestamp) AS loads_landed,
    count(ingestion_timestamp) AS rows_landed,
    CASE
        WHEN log_entries = 0 THEN 'NOT_LOGGED'
        WHEN rows_landed = rows_logged THEN 'MATCH'
        WHEN rows_landed < rows_logged THEN 'ROWS_MISSING'
        ELSE 'ROWS_EXTRA'
    END AS verdict
FROM evidence
GROUP BY target_table, source_file_name
