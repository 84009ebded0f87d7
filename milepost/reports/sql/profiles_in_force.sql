-- uses: ranked_members
-- For each member and load that brought a valid record, the record in force from then on.
WITH loads AS (
    SELECT DISTINCT
        member_id,
        ingestion_timestamp AS since,
        min(recency) OVER (PARTITION BY member_id ORDER BY ingestion_timestamp) AS recency
    FROM ranked_members
)
SELECT member_id, since, country, tier_code, is_active, last_flight_date
FROM loads
JOIN ranked_members USING (member_id, recency)
