-- uses: member_records
SELECT * EXCLUDE (is_valid) FROM member_records
