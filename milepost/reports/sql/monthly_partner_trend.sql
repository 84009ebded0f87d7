-- uses: completed_fact
WITH monthly AS (
    SELECT
        member_country,
        upper(coalesce(partner, '')) AS partner,
        date_trunc('month', txn_date)::DATE AS txn_month,
        count(*) AS transactions,
        sum(miles_redeemed)::BIGINT AS total_miles
    FROM completed_fact
    GROUP BY ALL
),
month_before AS (
    SELECT
        member_country, partner, (txn_month + INTERVAL 1 MONTH)::DATE AS txn_month,
        total_miles AS miles_before
    FROM monthly
)
SELECT
    monthly.*,
    total_miles / sum(total_miles) OVER (PARTITION BY member_country, txn_month) AS country_share,
    total_miles / miles_before - 1 AS growth,
    (sum(total_miles) OVER (
        PARTITION BY member_country, partner, year(txn_month) ORDER BY txn_month
    ))::BIGINT AS year_to_date_miles
FROM monthly
LEFT JOIN month_before USING (member_country, partner, txn_month)
