-- uses: numbered_member_lines
-- What the waiting member files add to the landing table.
SELECT
    field[3] AS member_name, field[4] AS member_id, field[5] AS enrollment_date,
    field[6] AS last_flight_date, field[7] AS tier_code, field[8] AS agent_name, field[9] AS state,
    field[10] AS country, field[13] AS post_code, field[11] AS dob, field[12] AS is_active,
    arrived_at AS ingestion_timestamp, source_file_name, line_number AS source_file_row_number
FROM (
    SELECT
        *,
        list_transform(
            string_split(line, '|'),
            lambda text: if(trim(text, ' ') IN ('', 'NULL', 'null'), NULL, trim(text, ' '))
        ) AS field
    FROM numbered_member_lines
    WHERE line_number > 1 AND NOT is_error
)
