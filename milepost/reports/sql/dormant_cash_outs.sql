-- uses: member_redemption_fact
WITH taken AS (
    SELECT *, sum(miles_redeemed) OVER (PARTITION BY member_id) AS all_miles
    FROM member_redemption_fact
    WHERE redemption_status <> 'CANCELLED'
),
cashed AS (
    SELECT
        *,
        sum(miles_redeemed) OVER (
            PARTITION BY member_id ORDER BY txn_date RANGE INTERVAL 29 DAYS PRECEDING
        ) AS recent_miles
    FROM taken
    WHERE was_stale_at_redemption = 'Y'
)
SELECT
    member_id, member_country,
    count(*) AS cash_outs,
    sum(miles_redeemed)::BIGINT AS cash_out_miles,
    sum(miles_redeemed) / max(all_miles) AS cash_out_share,
    max(days_since_last_flight_at_txn) AS max_days_since_flight,
    max(recent_miles)::BIGINT AS peak_30_day_miles,
    first(txn_date ORDER BY recent_miles DESC, txn_date) AS peak_end_date
FROM cashed
GROUP BY ALL
