-- When each feed last loaded, its longest pause, and its files that never loaded.
WITH attempts AS (FROM ingestion_logs WHERE load_timestamp::DATE <= DATE '2025-01-15'),
loads AS (FROM attempts WHERE status IN ('LOADED', 'PARTIALLY_LOADED')),
days AS (SELECT DISTINCT target_table, load_timestamp::DATE AS day FROM loads),
gaps AS (
    SELECT later.target_table, later.day - earlier.day AS gap
    FROM days later
    ASOF JOIN days earlier ON later.target_table = earlier.target_table AND later.day > earlier.day
),
feeds AS (
    SELECT
        feed AS target_table,
        (SELECT max(load_timestamp) FROM loads WHERE target_table = feed) AS last_loaded_at,
        (SELECT count(*) FROM days WHERE target_table = feed) AS load_days,
        (SELECT max(gap)::INTEGER FROM gaps WHERE target_table = feed) AS longest_gap_days,
        (
            SELECT count(DISTINCT source_file_name)
            FROM attempts ANTI JOIN loads USING (target_table, source_file_name)
            WHERE target_table = feed
        ) AS files_never_loaded
    FROM (VALUES ('RAW.RAW_MEMBER_FEED'), ('RAW.RAW_REDEMPTION_FEED_HIST')) named (feed)
)
SELECT
    target_table, last_loaded_at,
    (DATE '2025-01-15' - last_loaded_at::DATE)::INTEGER AS days_since_load,
    (days_since_load <= 1) IS NOT TRUE AS is_overdue,
    load_days, longest_gap_days, files_never_loaded
FROM feeds
