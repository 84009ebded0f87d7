-- uses: member_records
WITH marked AS (
    SELECT
        *,
        max(if(is_valid, NULL, ingestion_timestamp)) OVER (PARTITION BY member_id)
            AS last_rejected_at
    FROM member_records
    WHERE member_id <> ''
)
SELECT
    member_id,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    min(ingestion_timestamp) FILTER (NOT is_valid) AS first_rejected_at,
    last_rejected_at,
    min(ingestion_timestamp) FILTER (ingestion_timestamp > last_rejected_at) AS corrected_at,
    (corrected_at::DATE - last_rejected_at::DATE)::INTEGER AS days_to_correct,
    CASE
        WHEN corrected_at IS NOT NULL THEN 'CORRECTED'
        WHEN bool_or(is_valid) THEN 'OLDER_RECORD_IN_FORCE'
        ELSE 'NEVER_CLEAN'
    END AS outcome
FROM marked
WHERE last_rejected_at IS NOT NULL
GROUP BY member_id, last_rejected_at
