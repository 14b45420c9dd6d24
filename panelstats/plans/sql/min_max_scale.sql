WITH panel AS (SELECT DISTINCT * FROM state_daily),
ext AS (SELECT MIN(confirmed_cases) AS lo, MAX(confirmed_cases) AS hi FROM panel)
SELECT state_name, date, confirmed_cases, (confirmed_cases - lo) / NULLIF(CAST(hi - lo AS DOUBLE), 0) AS scaled_cases
FROM panel, ext
