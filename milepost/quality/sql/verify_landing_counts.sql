SELECT *
FROM (
    VALUES
        ('RAW_MEMBER_FEED', (SELECT count(*) FROM raw_member_feed)),
        ('RAW_REDEMPTION_FEED_HIST', (SELECT count(*) FROM raw_redemption_feed_hist))
) counts (table_name, record_count)
