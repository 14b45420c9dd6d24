WITH panel AS (SELECT DISTINCT * FROM state_daily)
SELECT date, state_name, confirmed_cases, deaths,
       (confirmed_cases - AVG(confirmed_cases) OVER (PARTITION BY state_name))
         / NULLIF(STDDEV_SAMP(confirmed_cases) OVER (PARTITION BY state_name), 0) AS confirmed_cases_zscore_state
FROM panel
