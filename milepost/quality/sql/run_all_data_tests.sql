-- uses: check_raw_layer, check_staging_layer, check_quarantine_layer, check_mart_layer
WITH outcomes AS (
    SELECT 'raw' AS test_group, failures FROM check_raw_layer
    UNION ALL
    SELECT 'staging', failures FROM check_staging_layer
    UNION ALL
    SELECT 'quarantine', failures FROM check_quarantine_layer
    UNION ALL
    SELECT 'marts', failures FROM check_mart_layer
    UNION ALL
    SELECT 'assertions', failures FROM (${check_business_assertions})
)
SELECT
    test_group,
    count(*)::INTEGER AS tests,
    (count(*) FILTER (failures = 0))::INTEGER AS tests_passed,
    (count(*) FILTER (failures > 0))::INTEGER AS tests_failed,
    sum(failures)::BIGINT AS failures,
    sum(sum(failures)) OVER () = 0 AS run_passed
FROM outcomes
GROUP BY test_group
