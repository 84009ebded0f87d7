-- uses: numbered_member_lines
WITH shapes AS (
    SELECT
        source_file_name, line_number,
        trim(string_split(line, '|')[2], ' ') AS marker,
        (1 + length(line) - length(replace(line, '|', '')))::INTEGER AS field_count
    FROM numbered_member_lines
)
SELECT
    source_file_name,
    line_number = 1 AS is_first_line,
    if(marker IN ('H', 'D'), marker, 'OTHER') AS record_type,
    field_count,
    ['SHORT', 'STANDARD', 'WITH_POST_CODE', 'LONG'][least(greatest(field_count, 11), 14) - 10]
        AS layout,
    count(*) AS line_count,
    min(line_number) AS first_line_number
FROM shapes
GROUP BY ALL
