-- uses: route_members_by_country, earlier_members, country_table_names
WITH old AS (
    SELECT country_table, earlier_members.*
    FROM earlier_members
    JOIN country_table_names USING (country)
),
new AS (FROM route_members_by_country),
changes AS (
    SELECT *, 'INSERT' AS action FROM new ANTI JOIN old USING (country_table, member_id)
    UNION ALL
    SELECT *, 'DELETE' FROM old ANTI JOIN new USING (country_table, member_id)
    UNION ALL
    SELECT *, 'UPDATE'
    FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING (country_table, member_id)
)
SELECT
    country_table, member_id, action, tier_code, last_flight_date, ingestion_timestamp,
    source_file_name, source_file_row_number
FROM changes
