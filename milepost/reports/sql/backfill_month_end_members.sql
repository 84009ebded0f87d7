-- uses: ranked_members
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(ingestion_timestamp)), max(ingestion_timestamp), INTERVAL 1 MONTH
    ))) AS month_end
    FROM raw_member_feed
),
snapshots AS (
    SELECT DISTINCT ON (month_end, member_id) *
    FROM month_ends
    JOIN ranked_members ON ingestion_timestamp::DATE <= month_end
    ORDER BY month_end, member_id, recency
)
SELECT
    month_end, country, tier_code,
    count(*) AS members,
    count(*) FILTER (is_active = 'A') AS active_members,
    count(*) FILTER (month_end - last_flight_date > 90) AS stale_members,
    count(*) FILTER (last_flight_date IS NULL) AS no_flight_members
FROM snapshots
GROUP BY ALL
