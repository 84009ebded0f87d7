-- uses: ranked_redemptions, stage_members
SELECT DISTINCT ON (txn_id) * EXCLUDE (recency)
FROM ranked_redemptions
SEMI JOIN stage_members USING (member_id)
ORDER BY txn_id, recency
