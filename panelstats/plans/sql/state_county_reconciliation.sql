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
moves AS (
  SELECT state_name, date,
         confirmed_cases - COALESCE(LAG(confirmed_cases) OVER (PARTITION BY state_name, geo_id ORDER BY date), 0) AS cm,
         COALESCE(deaths, 0) - COALESCE(LAG(COALESCE(deaths, 0)) OVER (PARTITION BY state_name, geo_id ORDER BY date), 0) AS dm
  FROM cur
),
perday AS (SELECT state_name, date, SUM(cm) AS cm, SUM(dm) AS dm, COUNT(*) AS n FROM moves GROUP BY state_name, date),
rollup AS (
  SELECT state_name, date,
         CAST(SUM(cm) OVER (PARTITION BY state_name ORDER BY date) AS BIGINT) AS confirmed_cases,
         CAST(SUM(dm) OVER (PARTITION BY state_name ORDER BY date) AS BIGINT) AS deaths,
         CAST(n AS BIGINT) AS counties_reporting
  FROM perday
),
panel AS (SELECT DISTINCT * FROM state_daily)
SELECT p.state_name, p.date, p.confirmed_cases AS state_confirmed_cases, r.confirmed_cases AS county_confirmed_cases,
       p.confirmed_cases - r.confirmed_cases AS confirmed_cases_gap, p.deaths AS state_deaths, r.deaths AS county_deaths,
       p.deaths - r.deaths AS deaths_gap
FROM panel p JOIN rollup r ON r.state_name = p.state_name AND r.date = p.date
