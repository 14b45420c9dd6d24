WITH panel AS (SELECT DISTINCT * FROM state_daily)
SELECT state_name, date, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       MAX(confirmed_cases) OVER (PARTITION BY state_name, year(date), month(date)) AS highest_monthly_confirmed_cases
FROM panel
