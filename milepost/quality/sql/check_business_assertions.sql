-- uses: stage_redemptions, quarantine_members, route_members_by_country
WITH counted (assertion, rows_checked, failures) AS (
    SELECT
        'redemptions_have_valid_member',
        count(*),
        count(*) FILTER (member_id NOT IN (SELECT member_id FROM stage_members))
    FROM stage_redemptions
    UNION ALL
    SELECT 'clean_members_not_in_quarantine', count(*), count(quarantine_reason)
    FROM stage_members
    LEFT JOIN quarantine_members USING (source_file_name, source_file_row_number)
    UNION ALL
    SELECT 'member_in_only_one_country', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM route_members_by_country GROUP BY member_id)
)
SELECT *, failures = 0 AS passed FROM counted
