-- uses: completed_fact
SELECT
    coalesce(f.member_country, 'ALL') AS member_country,
    coalesce(f.member_tier_name, 'ALL') AS member_tier_name,
    coalesce(f.member_age_group, 'ALL') AS member_age_group,
    coalesce(f.partner_type, 'ALL') AS partner_type,
    count(*) AS transactions,
    count(DISTINCT member_id) AS members,
    sum(miles_redeemed)::BIGINT AS total_miles,
    sum(if(was_stale_at_redemption = 'Y', miles_redeemed, 0))::BIGINT AS stale_miles
FROM completed_fact f
GROUP BY CUBE (f.member_country, f.member_tier_name, f.member_age_group, f.partner_type)
HAVING transactions > 0
