-- uses: quarantine_redemptions
SELECT
    quarantine_record_id, txn_id_raw, member_id_raw, ingestion_timestamp, source_file_name,
    quarantine_reason, if(ingestion_timestamp < TIMESTAMP '2024-10-01', 1, 2) AS first_run
FROM quarantine_redemptions
