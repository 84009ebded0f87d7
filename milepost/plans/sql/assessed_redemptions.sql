-- Every flat redemption record, typed, with the texts of the rules that it breaks.
WITH trimmed AS (
    SELECT
        f AS landed,
        trim(feed_date, ' ') AS reported,
        trim(txn_date, ' ') AS redeemed,
        trim(miles_redeemed, ' ') AS miles
    FROM raw_redemption_feed f
),
typed AS (
    SELECT
        trim(landed.txn_id, ' ') AS txn_id,
        trim(landed.member_id, ' ') AS member_id,
        if(regexp_full_match(reported, '[0-9]{8}') AND reported NOT LIKE '0000%',
           try_strptime(reported, '%Y%m%d')::DATE, NULL) AS feed_date,
        if(regexp_full_match(redeemed, '[0-9]{8}') AND redeemed NOT LIKE '0000%',
           try_strptime(redeemed, '%Y%m%d')::DATE, NULL) AS txn_date,
        trim(landed.partner, ' ') AS partner,
        if(regexp_full_match(miles, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
           try_cast(try_cast(miles AS DECIMAL(38, 0)) AS BIGINT), NULL) AS miles_redeemed,
        upper(trim(landed.status, ' ')) AS status,
        landed.ingestion_timestamp,
        landed.source_file_name,
        landed
    FROM trimmed
)
SELECT
    *,
    list_filter([
        if(txn_id <> '', NULL, 'R01:TXN_ID_NULL_OR_EMPTY'),
        if(member_id <> '', NULL, 'R02:MEMBER_ID_NULL_OR_EMPTY'),
        if(txn_date IS NOT NULL, NULL, 'R03:TXN_DATE_UNPARSEABLE'),
        if(miles_redeemed > 0, NULL, 'R04:MILES_REDEEMED_INVALID_OR_NON_POSITIVE'),
        if(status IN ('COMPLETED', 'PENDING', 'CANCELLED'), NULL, 'R05:INVALID_STATUS')
    ], lambda failure: failure IS NOT NULL) AS failures
FROM typed
