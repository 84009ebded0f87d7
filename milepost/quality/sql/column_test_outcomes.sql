-- The outcomes of `tests` on `tested`, which has every row of the tested tables as JSON.
WITH cells AS (
    SELECT table_name, column_name, test, accepted, fields ->> column_name AS value, count(*) AS n
    FROM tests
    JOIN tested USING (table_name)
    GROUP BY ALL
),
counted AS (
    SELECT
        table_name, column_name, test,
        sum(n) FILTER (
            value IS NOT NULL OR column_name NOT IN ('stale_member', 'was_stale_at_redemption')
        ) AS checked,
        sum(CASE test
            WHEN 'not_null' THEN if(value IS NULL, n, 0)
            WHEN 'unique' THEN if(value IS NOT NULL AND n > 1, 1, 0)
            ELSE if(NOT list_contains(accepted, value), n, 0)
        END) AS failed
    FROM cells
    GROUP BY ALL
)
SELECT
    table_name, column_name, test,
    coalesce(checked, 0)::BIGINT AS rows_checked,
    coalesce(failed, 0)::BIGINT AS failures,
    coalesce(failed, 0) = 0 AS passed
FROM tests
LEFT JOIN counted USING (table_name, column_name, test)
