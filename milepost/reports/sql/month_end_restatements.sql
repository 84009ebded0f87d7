-- uses: ranked_redemptions, stage_members, stage_redemptions
-- Each month's completed redemptions as known when the month ended, and as known now.
WITH versions AS (FROM ranked_redemptions SEMI JOIN stage_members USING (member_id)),
months AS (SELECT DISTINCT txn_id, last_day(txn_date) AS month_end FROM versions),
at_close AS (
    SELECT DISTINCT ON (txn_id, month_end) *
    FROM months
    JOIN versions USING (txn_id)
    WHERE ingestion_timestamp::DATE <= month_end
    ORDER BY txn_id, month_end, recency
),
counted AS (
    SELECT *, true AS is_at_close FROM at_close WHERE last_day(txn_date) = month_end
    UNION ALL BY NAME
    SELECT *, false AS is_at_close FROM stage_redemptions
)
SELECT
    date_trunc('month', txn_date)::DATE AS txn_month,
    count(*) FILTER (is_at_close) AS transactions_at_close,
    count(*) FILTER (NOT is_at_close) AS transactions_now,
    sum(if(is_at_close, miles_redeemed, 0))::BIGINT AS miles_at_close,
    sum(if(is_at_close, 0, miles_redeemed))::BIGINT AS miles_now,
    miles_now - miles_at_close AS restated_miles
FROM counted
WHERE status = 'COMPLETED'
GROUP BY txn_month
