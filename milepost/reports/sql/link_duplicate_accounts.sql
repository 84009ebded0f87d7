-- uses: ranked_members
WITH RECURSIVE claims AS (
    SELECT DISTINCT member_id, upper(member_name) AS name, dob FROM ranked_members
),
reachable (member_id, other_id) AS (
    SELECT member_id, member_id FROM claims
    UNION
    SELECT reachable.member_id, twin.member_id
    FROM reachable
    JOIN claims own ON own.member_id = reachable.other_id
    JOIN claims twin ON twin.name = own.name AND twin.dob = own.dob
)
SELECT member_id, min(other_id) AS person_id, count(*) AS account_count
FROM reachable
GROUP BY member_id
