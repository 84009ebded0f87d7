-- uses: ranked_members
SELECT
    source_file_name, ingestion_timestamp,
    count(*) AS landed_rows,
    count(*) FILTER (recency IS NULL) AS rejected_rows,
    count(*) FILTER (recency = 1) AS current_rows,
    count(*) FILTER (recency > 1) AS superseded_rows
FROM raw_member_feed
LEFT JOIN ranked_members USING (source_file_name, ingestion_timestamp, source_file_row_number)
GROUP BY ALL
