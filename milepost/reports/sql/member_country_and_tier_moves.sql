-- uses: member_profile_history
WITH steps AS (
    SELECT
        new.member_id,
        unnest(['country', 'tier_code']) AS attribute,
        date_trunc('month', new.valid_from)::DATE AS move_month,
        unnest([old.country, old.tier_code]) AS from_value,
        unnest([new.country, new.tier_code]) AS to_value
    FROM member_profile_history old
    JOIN member_profile_history new
        ON new.member_id = old.member_id AND new.version = old.version + 1
)
SELECT * EXCLUDE (member_id), count(*) AS moves, count(DISTINCT member_id) AS members
FROM steps
WHERE from_value <> to_value
GROUP BY ALL
