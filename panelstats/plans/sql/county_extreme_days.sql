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
sc AS (
  SELECT *,
         (confirmed_cases_day - AVG(confirmed_cases_day) OVER (PARTITION BY geo_id))
           / NULLIF(STDDEV_SAMP(confirmed_cases_day) OVER (PARTITION BY geo_id), 0) AS confirmed_cases_day_zscore,
         (deaths_day - AVG(deaths_day) OVER (PARTITION BY geo_id))
           / NULLIF(STDDEV_SAMP(deaths_day) OVER (PARTITION BY geo_id), 0) AS deaths_day_zscore
  FROM ch
),
lng AS (
  SELECT geo_id, state_name, date, 'confirmed_cases' AS measure,
         CASE WHEN confirmed_cases_day < 0 THEN 0 ELSE confirmed_cases_day END AS value, confirmed_cases_day_zscore AS zscore FROM sc
  UNION ALL
  SELECT geo_id, state_name, date, 'deaths', CASE WHEN deaths_day < 0 THEN 0 ELSE deaths_day END, deaths_day_zscore FROM sc
),
rk AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY geo_id, measure ORDER BY zscore DESC, date) AS rh,
            ROW_NUMBER() OVER (PARTITION BY geo_id, measure ORDER BY zscore ASC, date) AS rl
  FROM lng WHERE zscore IS NOT NULL
)
SELECT geo_id, date, measure, value, zscore, 'high' AS direction, CAST(rh AS INTEGER) AS rank FROM rk WHERE rh <= 5
UNION ALL
SELECT geo_id, date, measure, value, zscore, 'low', CAST(rl AS INTEGER) FROM rk WHERE rl <= 5
