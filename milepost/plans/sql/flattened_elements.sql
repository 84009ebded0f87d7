-- The transactions in the landed documents, as text, with every key of every layout.
WITH elements AS (
    SELECT
        ingestion_timestamp,
        source_file_name,
        [raw_payload -> '$.member_id', raw_payload -> '$.feed_date'] AS of_document,
        unnest((raw_payload -> '$.redemptions[*]') || (raw_payload -> '$.redemptions.*')) AS element
    FROM raw_redemption_feed_hist
    WHERE json_valid(raw_payload)
),
texts AS (
    SELECT
        ingestion_timestamp,
        source_file_name,
        list_transform(
            of_document || json_extract(
                element,
                ['$.txn_id', '$.txn_date', '$.partner', '$.miles_redeemed', '$.status', '$.channel']
            ),
            lambda value: if(
                json_type(value) = 'DOUBLE',
                rtrim(rtrim(try_cast(value ->> '$' AS DECIMAL(38, 15))::VARCHAR, '0'), '.'),
                value ->> '$'
            )
        ) AS text
    FROM elements
)
SELECT
    text[3] AS txn_id, text[1] AS member_id, text[2] AS feed_date, text[4] AS txn_date,
    text[5] AS partner, text[6] AS miles_redeemed, text[7] AS status, text[8] AS channel,
    ingestion_timestamp, source_file_name
FROM texts
