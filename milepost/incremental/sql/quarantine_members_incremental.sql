-- uses: assessed_members, quarantine_members
WITH runs AS (
    SELECT
        source_file_name,
        source_file_row_number,
        if(min(ingestion_timestamp) < TIMESTAMP '2024-10-01', 1, 2) AS first_run,
        if(max(ingestion_timestamp) < TIMESTAMP '2024-10-01', 1, 2) AS last_run
    FROM assessed_members
    WHERE len(failures) > 0
    GROUP BY source_file_name, source_file_row_number
)
SELECT
    source_file_name, source_file_row_number, ingestion_timestamp, member_id_raw, quarantine_reason,
    first_run, last_run
FROM quarantine_members
JOIN runs USING (source_file_name, source_file_row_number)
