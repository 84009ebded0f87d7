-- uses: completed_fact
WITH totals AS (
    SELECT
        member_country, member_tier_code, member_id, member_name,
        count(*) AS transactions, sum(miles_redeemed)::BIGINT AS total_miles
    FROM completed_fact
    GROUP BY ALL
)
SELECT
    member_country, member_tier_code,
    (row_number() OVER (peers ORDER BY total_miles DESC, member_id))::INTEGER AS member_rank,
    member_id, member_name, transactions, total_miles,
    total_miles / sum(total_miles) OVER peers AS miles_share
FROM totals
WINDOW peers AS (PARTITION BY member_country, member_tier_code)
QUALIFY member_rank <= 10
