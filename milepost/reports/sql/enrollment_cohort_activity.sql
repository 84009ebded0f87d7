-- uses: completed_fact
WITH cohorts AS (
    SELECT year(enrollment_date)::INTEGER AS enrollment_year, count(*) AS cohort_members
    FROM stage_members
    GROUP BY ALL
)
SELECT
    enrollment_year,
    if(member_tenure_days_at_txn < 0, -1, member_tenure_days_at_txn // 365) AS tenure_year,
    cohort_members,
    count(DISTINCT member_id) AS redeeming_members,
    redeeming_members / cohort_members AS redeeming_share,
    count(*) AS transactions,
    sum(miles_redeemed)::BIGINT AS total_miles
FROM completed_fact
JOIN cohorts ON enrollment_year = year(member_enrollment_date)
GROUP BY enrollment_year, tenure_year, cohort_members
