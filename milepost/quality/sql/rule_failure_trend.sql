-- uses: feed_failures
WITH days AS (
    SELECT
        feed,
        unnest(generate_series(
            min(ingestion_timestamp)::DATE, max(ingestion_timestamp)::DATE, INTERVAL 1 DAY
        ))::DATE AS ingestion_date
    FROM feed_failures
    GROUP BY feed
),
grid AS (
    SELECT *, 'R0' || unnest(generate_series(1, if(feed = 'members', 8, 5))) AS rule_code FROM days
)
SELECT
    feed, ingestion_date, rule_code,
    count(failures) AS landed_rows,
    count(*) FILTER (contains(array_to_string(failures, ' '), rule_code)) AS failed_rows,
    count(*) FILTER (len(failures) = 1 AND starts_with(failures[1], rule_code)) AS sole_failures,
    failed_rows / nullif(landed_rows, 0) AS failure_rate
FROM grid
LEFT JOIN (SELECT *, ingestion_timestamp::DATE AS ingestion_date FROM feed_failures)
    USING (feed, ingestion_date)
GROUP BY feed, ingestion_date, rule_code
