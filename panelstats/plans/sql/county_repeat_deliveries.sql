WITH g AS (SELECT loaded_at, COUNT(*) AS n FROM county_daily GROUP BY geo_id, date, state_name, county, confirmed_cases, deaths, loaded_at)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(n - 1) AS BIGINT) AS repeated_rows
FROM g GROUP BY CAST(timezone('UTC', loaded_at) AS DATE)
