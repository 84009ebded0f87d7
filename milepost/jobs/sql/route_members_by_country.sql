-- uses: stage_members, country_table_names
SELECT country_table, stage_members.*
FROM stage_members
JOIN country_table_names USING (country)
