-- uses: assessed_redemptions, stage_members
WITH reported AS (
    SELECT
        upper(coalesce(partner, '')) AS partner,
        date_trunc('month', ingestion_timestamp)::DATE AS ingestion_month,
        len(failures) = 0 AS is_valid,
        member_id IN (SELECT member_id FROM stage_members) AS has_member,
        (ingestion_timestamp::DATE - txn_date)::INTEGER AS delay
    FROM assessed_redemptions
),
scored AS (
    SELECT
        partner, ingestion_month,
        count(*) AS landed_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows,
        count(*) FILTER (is_valid AND NOT has_member) AS orphan_rows,
        list(delay ORDER BY delay) FILTER (is_valid) AS delays
    FROM reported
    GROUP BY ALL
)
SELECT
    * EXCLUDE (delays),
    delays[(len(delays) * 50 + 99) // 100] AS median_delay_days,
    delays[(len(delays) * 95 + 99) // 100] AS p95_delay_days
FROM scored
