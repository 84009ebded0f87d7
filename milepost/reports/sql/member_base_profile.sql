-- uses: stage_members
SELECT
    country, tier_code,
    count(*) AS members,
    count(*) FILTER (is_active = 'A') AS active_members,
    count(*) FILTER (stale_member = 'Y') AS stale_members,
    count(*) FILTER (is_active = 'A' AND stale_member = 'Y') AS active_but_stale,
    count(*) FILTER (stale_member IS NULL) AS no_flight_members,
    stale_members / nullif(count(last_flight_date), 0) AS stale_share,
    avg(age) AS avg_age,
    avg(if(strftime(dob, '%m%d') > '0115', age - 1, age)) AS avg_completed_age
FROM stage_members
GROUP BY country, tier_code
