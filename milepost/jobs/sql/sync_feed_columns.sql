-- uses: flattened_elements
SELECT *
FROM (
    SELECT * EXCLUDE (feed_date) FROM flattened_elements
    UNION BY NAME
    SELECT * EXCLUDE (feed_date) FROM raw_redemption_feed
)
QUALIFY txn_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY txn_id
    ORDER BY ingestion_timestamp DESC, source_file_name DESC, status NULLS FIRST,
        member_id NULLS FIRST, txn_date NULLS FIRST, partner NULLS FIRST,
        miles_redeemed NULLS FIRST, channel NULLS LAST
)
