-- uses: orphan_redemptions, landed_member_lines
WITH extended_feed AS (FROM raw_member_feed UNION ALL BY NAME FROM landed_member_lines),
members_after AS (WITH raw_member_feed AS (FROM extended_feed) FROM (${stage_members})),
quarantine_after AS (WITH raw_member_feed AS (FROM extended_feed) FROM (${quarantine_members})),
orphans AS (
    SELECT *, member_id IN (SELECT member_id FROM members_after) AS is_released
    FROM orphan_redemptions
),
winners AS (
    SELECT DISTINCT ON (txn_id) txn_id, source_file_name, is_released AS is_current
    FROM (FROM orphans WHERE is_released UNION ALL BY NAME FROM (${stage_redemptions}))
    ORDER BY txn_id, ingestion_timestamp DESC, source_file_name DESC, status, member_id
)
SELECT
    source_file_name, txn_id, member_id, miles_redeemed, orphan_reason AS reason_before,
    if(is_released, 'RELEASED', 'STILL_ORPHAN') AS outcome,
    CASE
        WHEN is_released THEN NULL
        WHEN member_id IN (SELECT member_id_raw FROM quarantine_after)
            THEN 'MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED'
        ELSE 'MEMBER_NOT_ENROLLED_OR_UNKNOWN'
    END AS reason_after,
    is_current IS TRUE AS is_current
FROM orphans
LEFT JOIN winners USING (source_file_name, txn_id)
