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
)
SELECT geo_id, state_name, date, confirmed_cases_day_zscore, deaths_day_zscore,
       COALESCE(confirmed_cases_day_zscore > 3 OR confirmed_cases_day_zscore < -3, FALSE) AS is_case_anomaly,
       COALESCE(deaths_day_zscore > 3 OR deaths_day_zscore < -3, FALSE) AS is_death_anomaly
FROM sc
