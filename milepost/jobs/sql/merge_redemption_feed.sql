-- uses: flatten_redemption_documents
SELECT *
FROM (FROM flatten_redemption_documents UNION BY NAME FROM raw_redemption_feed)
QUALIFY txn_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY txn_id
    ORDER BY ingestion_timestamp DESC, source_file_name DESC, status NULLS FIRST,
        member_id NULLS FIRST, feed_date NULLS FIRST, txn_date NULLS FIRST, partner NULLS FIRST,
        miles_redeemed NULLS FIRST
)
