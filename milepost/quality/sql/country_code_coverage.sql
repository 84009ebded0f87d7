WITH sent AS (
    SELECT
        upper(trim(coalesce(country, ''), ' ')) AS sent_spelling,
        nullif(trim(member_id, ' '), '') AS member_id
    FROM raw_member_feed
)
SELECT
    coalesce(sent_spelling, raw_country_code) AS spelling, standard_country_code, country_name,
    CASE
        WHEN sent_spelling IS NULL THEN 'UNUSED'
        WHEN raw_country_code IS NULL THEN 'UNMAPPED'
        ELSE 'MAPPED'
    END AS coverage,
    count(sent_spelling) AS row_count,
    count(DISTINCT member_id) AS member_count
FROM sent
FULL JOIN country_mapping ON raw_country_code = sent_spelling
GROUP BY ALL
