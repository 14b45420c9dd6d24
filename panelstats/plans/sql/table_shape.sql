WITH t AS (SELECT 1)
SELECT 'county_daily' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(7 AS BIGINT) AS columns FROM county_daily
UNION ALL SELECT 'state_daily', COUNT(*), 5 FROM state_daily
UNION ALL SELECT 'county_population', COUNT(*), 4 FROM county_population
UNION ALL SELECT 'population_payloads', COUNT(*), 5 FROM population_payloads
