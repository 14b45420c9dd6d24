WITH panel AS (SELECT DISTINCT state_name, date, confirmed_cases, deaths FROM state_daily),
ch AS (
  SELECT state_name, date,
         confirmed_cases - LAG(confirmed_cases) OVER (PARTITION BY state_name ORDER BY date) AS confirmed_cases_day
  FROM panel
),
roll AS (
  SELECT state_name, date, confirmed_cases_day,
         COUNT(confirmed_cases_day) OVER w AS n,
         AVG(confirmed_cases_day) OVER w AS m,
         STDDEV_SAMP(confirmed_cases_day) OVER w AS s
  FROM ch
  WINDOW w AS (PARTITION BY state_name ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT state_name, date, confirmed_cases_day,
       CASE WHEN n >= 7 THEN m END AS rolling_mean,
       CASE WHEN n >= 7 THEN s END AS rolling_sd,
       (confirmed_cases_day - CASE WHEN n >= 7 THEN m END) / NULLIF(CASE WHEN n >= 7 THEN s END, 0) AS rolling_zscore
FROM roll
