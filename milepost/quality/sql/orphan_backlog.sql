-- uses: orphan_redemptions
WITH kept AS (
    SELECT DISTINCT ON (member_id, txn_id) *
    FROM orphan_redemptions
    ORDER BY member_id, txn_id, ingestion_timestamp DESC, source_file_name DESC
),
faults AS (
    SELECT DISTINCT ON (member_id_raw) member_id_raw AS member_id, quarantine_reason
    FROM quarantine_members
    ORDER BY member_id_raw, ingestion_timestamp DESC, source_file_name DESC,
        source_file_row_number DESC
),
backlog AS (
    SELECT
        member_id, orphan_reason,
        count(*) AS transactions,
        sum(if(status = 'CANCELLED', 0, miles_redeemed))::BIGINT AS blocked_miles,
        min(txn_date) AS oldest_txn_date,
        quarantine_reason AS latest_quarantine_reason
    FROM kept
    LEFT JOIN faults USING (member_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY blocked_miles DESC, member_id) AS priority FROM backlog
