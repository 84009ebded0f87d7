-- uses: assessed_members
-- The member lines that are not the same in every load of their file.
SELECT
    source_file_name, source_file_row_number, file_loads,
    count(*) AS loads,
    count(*) FILTER (len(failures) > 0) AS rejected_loads,
    min(ingestion_timestamp) AS first_ingested,
    max(ingestion_timestamp) AS last_ingested,
    concat_ws(
        ',',
        if(count(DISTINCT [landed.member_name]) > 1, 'member_name', NULL),
        if(count(DISTINCT [landed.member_id]) > 1, 'member_id', NULL),
        if(count(DISTINCT [landed.enrollment_date]) > 1, 'enrollment_date', NULL),
        if(count(DISTINCT [landed.last_flight_date]) > 1, 'last_flight_date', NULL),
        if(count(DISTINCT [landed.tier_code]) > 1, 'tier_code', NULL),
        if(count(DISTINCT [landed.agent_name]) > 1, 'agent_name', NULL),
        if(count(DISTINCT [landed.state]) > 1, 'state', NULL),
        if(count(DISTINCT [landed.country]) > 1, 'country', NULL),
        if(count(DISTINCT [landed.post_code]) > 1, 'post_code', NULL),
        if(count(DISTINCT [landed.dob]) > 1, 'dob', NULL),
        if(count(DISTINCT [landed.is_active]) > 1, 'is_active', NULL)
    ) AS changed_fields,
    nullif(array_to_string(arg_min(failures, ingestion_timestamp), ' | '), '') AS reason_before,
    nullif(array_to_string(arg_max(failures, ingestion_timestamp), ' | '), '') AS reason_after
FROM assessed_members
JOIN (
    SELECT source_file_name, count(DISTINCT ingestion_timestamp) AS file_loads
    FROM assessed_members
    GROUP BY ALL
) USING (source_file_name)
GROUP BY source_file_name, source_file_row_number, file_loads
HAVING changed_fields <> '' OR loads < file_loads
