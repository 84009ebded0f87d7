-- uses: member_redemption_fact
WITH limited (table_name, row_key, column_name, value, declared_length) AS (
    SELECT
        'stg_members', member_id, unnest(['member_id', 'member_name', 'agent_name', 'state']),
        unnest([member_id, member_name, agent_name, state]), unnest([18, 255, 255, 5])
    FROM stage_members
    UNION ALL
    SELECT 'stg_redemptions', txn_id, 'member_id', member_id, 18 FROM stage_redemptions
    UNION ALL
    SELECT
        'fct_member_redemptions', txn_id, unnest(['member_id', 'member_name', 'member_state']),
        unnest([member_id, member_name, member_state]), unnest([18, 255, 5])
    FROM member_redemption_fact
)
SELECT
    table_name, row_key, column_name, 'TOO_LONG' AS violation, declared_length,
    length(value)::INTEGER AS actual_length
FROM limited
WHERE length(value) > declared_length
UNION ALL
SELECT 'fct_member_redemptions', txn_id, 'partner', 'NULL_VALUE', NULL, NULL
FROM member_redemption_fact
WHERE partner IS NULL
