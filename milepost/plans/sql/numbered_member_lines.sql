-- The lines of the waiting member files with their numbers, and whether each is unreadable.
SELECT
    *,
    row_number() OVER (PARTITION BY source_file_name ORDER BY byte_offset) AS line_number,
    line = '' OR contains(line, chr(65533)) AS is_error
FROM member_feed_lines
