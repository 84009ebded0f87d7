-- uses: assessed_members
SELECT DISTINCT ON (source_file_name, source_file_row_number)
    landed.member_id AS member_id_raw, landed.member_name,
    landed.enrollment_date AS enrollment_date_raw, landed.last_flight_date AS last_flight_date_raw,
    landed.dob AS dob_raw, landed.tier_code, landed.country, landed.is_active, landed.agent_name,
    landed.state, landed.post_code AS post_code_raw,
    ingestion_timestamp, source_file_name, source_file_row_number,
    array_to_string(failures, ' | ') AS quarantine_reason
FROM assessed_members
WHERE len(failures) > 0
ORDER BY source_file_name, source_file_row_number, ingestion_timestamp DESC
