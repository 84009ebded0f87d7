-- uses: ranked_redemptions, stage_members
WITH fates AS (
    SELECT source_file_name, miles_redeemed, 'REJECTED' AS fate
    FROM assessed_redemptions
    WHERE len(failures) > 0
    UNION ALL
    SELECT source_file_name, miles_redeemed, 'ORPHAN'
    FROM ranked_redemptions
    ANTI JOIN stage_members USING (member_id)
    UNION ALL
    SELECT
        source_file_name, miles_redeemed,
        if(recency = min(recency) OVER (PARTITION BY txn_id), 'CLEAN', 'SUPERSEDED')
    FROM ranked_redemptions
    SEMI JOIN stage_members USING (member_id)
)
SELECT
    source_file_name, fate, count(*) AS row_count, coalesce(sum(miles_redeemed), 0)::BIGINT AS miles
FROM fates
GROUP BY ALL
