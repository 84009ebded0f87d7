-- uses: ranked_members
SELECT
    member_id,
    count(DISTINCT country)::INTEGER AS country_count,
    string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
    first(country ORDER BY recency) AS routed_country,
    last(country ORDER BY ingestion_timestamp, source_file_name, source_file_row_number)
        AS last_received_country
FROM ranked_members
GROUP BY member_id
HAVING country_count > 1
