-- uses: profiles_in_force
WITH starts AS (
    FROM profiles_in_force
    QUALIFY [country, tier_code, is_active] IS DISTINCT FROM
        lag([country, tier_code, is_active]) OVER (PARTITION BY member_id ORDER BY since)
)
SELECT
    member_id, (row_number() OVER in_time)::INTEGER AS version, country, tier_code, is_active,
    since AS valid_from, lead(since) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY member_id ORDER BY since)
