-- uses: assessed_members
WITH reassessed AS (WITH country_mapping AS (FROM country_mapping_next) FROM (${assessed_members})),
restaged AS (WITH country_mapping AS (FROM country_mapping_next) FROM (${stage_members}))
SELECT
    ingestion_timestamp, source_file_name, source_file_row_number,
    old.landed.member_id AS member_id_raw,
    old.landed.country AS country_raw,
    nullif(array_to_string(old.failures, ' | '), '') AS reason_before,
    nullif(array_to_string(new.failures, ' | '), '') AS reason_after,
    CASE
        WHEN len(new.failures) = 0 THEN 'RELEASED'
        WHEN len(old.failures) = 0 THEN 'NEWLY_REJECTED'
        ELSE 'REASON_CHANGED'
    END AS change,
    restaged.member_id IS NOT NULL AS is_current
FROM assessed_members old
JOIN reassessed new USING (ingestion_timestamp, source_file_name, source_file_row_number)
LEFT JOIN restaged USING (ingestion_timestamp, source_file_name, source_file_row_number)
WHERE old.failures <> new.failures
