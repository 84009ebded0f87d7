-- uses: quarantine_members, quarantine_redemptions, orphan_redemptions
WITH tested AS (
    SELECT 'quarantine_members' AS table_name, to_json(t) AS fields
    FROM (SELECT *, 'now' AS quarantined_at FROM quarantine_members) t
    UNION ALL
    SELECT 'quarantine_redemptions', to_json(t)
    FROM (SELECT *, 'now' AS quarantined_at FROM quarantine_redemptions) t
    UNION ALL
    SELECT 'orphan_redemptions', to_json(t)
    FROM (SELECT *, 'now' AS detected_at FROM orphan_redemptions) t
),
tests AS (
    SELECT table_name, test, unnest(names) AS column_name, NULL::VARCHAR[] AS accepted
    FROM (
        VALUES
            ('quarantine_members', 'not_null',
             ['source_file_name', 'source_file_row_number', 'ingestion_timestamp',
              'quarantine_reason', 'quarantined_at']),
            ('quarantine_redemptions', 'unique', ['quarantine_record_id']),
            ('quarantine_redemptions', 'not_null',
             ['quarantine_record_id', 'source_file_name', 'quarantine_reason', 'quarantined_at']),
            ('orphan_redemptions', 'not_null',
             ['txn_id', 'member_id', 'source_file_name', 'orphan_reason', 'detected_at'])
    ) declared (table_name, test, names)
)
FROM (${column_test_outcomes})
