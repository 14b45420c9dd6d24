WITH panel AS (SELECT DISTINCT * FROM state_daily)
SELECT state_name, date, confirmed_cases, deaths,
       confirmed_cases / NULLIF(CAST(deaths AS DOUBLE), 0) AS confirmed_cases_per_death
FROM panel
