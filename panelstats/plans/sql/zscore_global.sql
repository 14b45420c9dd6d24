WITH panel AS (SELECT DISTINCT * FROM state_daily),
stats AS (SELECT AVG(confirmed_cases) AS m, STDDEV_SAMP(confirmed_cases) AS s FROM panel)
SELECT date, state_name, confirmed_cases, deaths, (confirmed_cases - m) / NULLIF(s, 0) AS confirmed_cases_zscore
FROM panel, stats
