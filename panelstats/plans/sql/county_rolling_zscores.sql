WITH valid AS (
  SELECT * FROM county_daily
  WHERE geo_id IS NOT NULL AND confirmed_cases IS NOT NULL AND confirmed_cases >= 0
    AND (deaths IS NULL OR deaths >= 0)
    AND date <= CAST(timezone('UTC', loaded_at) AS DATE)
),
cur AS (
  SELECT geo_id, date, state_name, county, confirmed_cases, deaths, loaded_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY geo_id, date
             ORDER BY loaded_at DESC, confirmed_cases DESC, deaths DESC NULLS LAST, state_name DESC, county DESC) AS rn
    FROM valid) WHERE rn = 1
),
ch AS (
  SELECT *,
         confirmed_cases - LAG(confirmed_cases) OVER (PARTITION BY geo_id ORDER BY date) AS confirmed_cases_day,
         deaths - LAG(deaths) OVER (PARTITION BY geo_id ORDER BY date) AS deaths_day
  FROM cur
),
roll AS (
  SELECT geo_id, date, confirmed_cases_day,
         COUNT(confirmed_cases_day) OVER w AS n,
         AVG(confirmed_cases_day) OVER w AS m,
         STDDEV_SAMP(confirmed_cases_day) OVER w AS s
  FROM ch
  WINDOW w AS (PARTITION BY geo_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT geo_id, date, confirmed_cases_day,
       CASE WHEN n >= 7 THEN m END AS rolling_mean,
       CASE WHEN n >= 7 THEN s END AS rolling_sd,
       (confirmed_cases_day - CASE WHEN n >= 7 THEN m END) / NULLIF(CASE WHEN n >= 7 THEN s END, 0) AS rolling_zscore
FROM roll
