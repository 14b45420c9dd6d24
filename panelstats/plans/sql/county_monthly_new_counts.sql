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
clp AS (
  SELECT geo_id, date, state_name,
         CASE WHEN confirmed_cases_day < 0 THEN 0 ELSE confirmed_cases_day END AS new_cases,
         CASE WHEN deaths_day < 0 THEN 0 ELSE deaths_day END AS new_deaths
  FROM ch
),
mon AS (
  SELECT geo_id, arg_max(state_name, (date, state_name)) AS state_name, strftime(date, '%Y-%m') AS month,
         CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS new_cases, CAST(COALESCE(SUM(new_deaths), 0) AS BIGINT) AS new_deaths
  FROM clp GROUP BY geo_id, strftime(date, '%Y-%m')
)
SELECT geo_id, state_name, month, new_cases, new_deaths FROM mon
