-- uses: stage_members, earlier_members
SELECT
    new.*,
    CASE
        WHEN old.member_id IS NULL THEN 'INSERTED'
        WHEN new.ingestion_timestamp >= TIMESTAMP '2024-10-01' THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS change,
    ['N', 'Y'][1 + (DATE '2024-10-01' - old.last_flight_date > 90)::INTEGER]
        AS previous_stale_member
FROM stage_members new
LEFT JOIN earlier_members old ON old.member_id = new.member_id
