-- uses: feed_failures
SELECT
    feed, source_file_name,
    count(*) FILTER (len(failures) = 0) AS valid_rows,
    count(*) FILTER (len(failures) > null_codes) AS flagged_rows,
    count(*) FILTER (len(failures) > null_codes AND null_codes > 0) AS shortened_rows,
    count(*) FILTER (len(failures) = null_codes AND null_codes > 0) AS lost_rows
FROM feed_failures
GROUP BY ALL
