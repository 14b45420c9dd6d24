WITH panel AS (SELECT DISTINCT * FROM state_daily),
highs AS (
  SELECT state_name, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
         MAX(date) AS date, MAX(confirmed_cases) AS highest_monthly_confirmed_cases
  FROM panel GROUP BY state_name, year(date), month(date)
)
SELECT state_name, year, month, date, highest_monthly_confirmed_cases FROM highs
ORDER BY highest_monthly_confirmed_cases DESC NULLS LAST, state_name, year, month
