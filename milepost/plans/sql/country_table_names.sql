-- The member table of each country.
SELECT *
FROM (
    VALUES ('IND', 'table_india'), ('USA', 'table_usa'), ('CAN', 'table_canada'),
        ('AUS', 'table_australia'), ('PHL', 'table_philippines')
) names (country, country_table)
