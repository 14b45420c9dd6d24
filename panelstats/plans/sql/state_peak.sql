WITH panel AS (SELECT DISTINCT * FROM state_daily),
peaks AS (SELECT state_name, MAX(confirmed_cases) AS highest_monthly_confirmed_cases FROM panel GROUP BY state_name),
ext AS (SELECT MIN(highest_monthly_confirmed_cases) AS lo, MAX(highest_monthly_confirmed_cases) AS hi FROM peaks)
SELECT state_name, highest_monthly_confirmed_cases,
       (highest_monthly_confirmed_cases - lo) / NULLIF(CAST(hi - lo AS DOUBLE), 0) AS normalized_value
FROM peaks, ext
ORDER BY highest_monthly_confirmed_cases DESC NULLS LAST, state_name
