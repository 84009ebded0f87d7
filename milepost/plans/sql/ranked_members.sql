-- uses: member_records
-- Valid member records. Of any set of one member's records, that with the least recency wins.
SELECT
    * EXCLUDE (is_valid),
    row_number() OVER (
        PARTITION BY member_id
        ORDER BY last_flight_date DESC NULLS LAST, ingestion_timestamp DESC,
            source_file_name DESC, source_file_row_number DESC
    ) AS recency
FROM member_records
WHERE is_valid
