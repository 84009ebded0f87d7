-- uses: earlier_orphans, orphan_redemptions, stage_members
WITH written AS (
    SELECT *, 1 AS last_run FROM earlier_orphans
    UNION ALL
    SELECT *, 2 FROM orphan_redemptions
    WHERE ingestion_timestamp
        > ifnull((SELECT max(ingestion_timestamp) FROM earlier_orphans), 'epoch')
)
SELECT DISTINCT ON (source_file_name, txn_id)
    *, member_id IN (SELECT member_id FROM stage_members) AS member_now_clean
FROM written
ORDER BY source_file_name, txn_id, last_run DESC
