-- uses: ranked_members
SELECT * EXCLUDE (recency) FROM ranked_members WHERE recency = 1
