-- uses: ranked_redemptions, stage_members, quarantine_members
SELECT DISTINCT ON (source_file_name, txn_id)
    * EXCLUDE (recency),
    if(member_id IN (SELECT member_id_raw FROM quarantine_members),
       'MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED', 'MEMBER_NOT_ENROLLED_OR_UNKNOWN') AS orphan_reason
FROM ranked_redemptions
ANTI JOIN stage_members USING (member_id)
ORDER BY source_file_name, txn_id, recency
