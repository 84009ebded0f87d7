-- uses: assessed_members
-- The staged columns of every landed member record, and whether it is valid.
SELECT
    member_id, member_name, enrollment_date, last_flight_date, dob, tier_code, country, is_active,
    agent_name, state, post_code,
    (2025 - year(dob))::INTEGER AS age,
    ['N', 'Y'][1 + (DATE '2025-01-15' - last_flight_date > 90)::INTEGER] AS stale_member,
    ingestion_timestamp, source_file_name, source_file_row_number,
    len(failures) = 0 AS is_valid
FROM assessed_members
