-- uses: earlier_member_feed, earlier_redemption_feed
WITH raw_member_feed AS (FROM earlier_member_feed),
raw_redemption_feed AS (FROM earlier_redemption_feed)
FROM (${orphan_redemptions})
