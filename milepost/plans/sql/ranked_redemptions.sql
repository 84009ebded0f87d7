-- uses: assessed_redemptions
-- Valid redemption records. Of any set of one transaction's versions, the least recency wins.
SELECT
    * EXCLUDE (landed, failures),
    row_number() OVER (
        PARTITION BY txn_id
        ORDER BY ingestion_timestamp DESC, source_file_name DESC, status, member_id,
            feed_date NULLS FIRST, txn_date, partner NULLS FIRST, miles_redeemed
    ) AS recency
FROM assessed_redemptions
WHERE len(failures) = 0
