-- uses: assessed_redemptions
SELECT DISTINCT ON (quarantine_record_id)
    md5(concat(
        landed.txn_id, '|', landed.member_id, '|', landed.txn_date, '|', source_file_name, '|',
        left(strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%f'), 23)
    )) AS quarantine_record_id,
    landed.txn_id AS txn_id_raw, landed.member_id AS member_id_raw,
    landed.feed_date AS feed_date_raw, landed.txn_date AS txn_date_raw, landed.partner,
    landed.miles_redeemed AS miles_redeemed_raw, landed.status AS status_raw,
    ingestion_timestamp, source_file_name,
    array_to_string(failures, ' | ') AS quarantine_reason
FROM assessed_redemptions
WHERE len(failures) > 0
ORDER BY quarantine_record_id, status_raw NULLS FIRST, feed_date_raw NULLS FIRST,
    landed.partner NULLS FIRST, miles_redeemed_raw NULLS FIRST, txn_id_raw NULLS FIRST,
    member_id_raw NULLS FIRST, txn_date_raw NULLS FIRST, ingestion_timestamp
