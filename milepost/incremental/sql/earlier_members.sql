-- uses: earlier_member_feed
WITH raw_member_feed AS (FROM earlier_member_feed)
FROM (${stage_members})
