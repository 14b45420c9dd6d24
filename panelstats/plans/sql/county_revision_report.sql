WITH dr AS (SELECT DISTINCT geo_id, date, state_name, county, confirmed_cases, deaths, loaded_at FROM county_daily WHERE geo_id IS NOT NULL),
rk AS (
  SELECT *, COUNT(*) OVER (PARTITION BY geo_id, date) AS deliveries,
         ROW_NUMBER() OVER (PARTITION BY geo_id, date ORDER BY loaded_at ASC, confirmed_cases ASC NULLS FIRST, deaths ASC NULLS FIRST) AS f,
         ROW_NUMBER() OVER (PARTITION BY geo_id, date ORDER BY loaded_at DESC, confirmed_cases DESC NULLS LAST, deaths DESC NULLS LAST) AS l
  FROM dr
)
SELECT a.geo_id, a.date, CAST(a.deliveries AS BIGINT) AS deliveries, a.loaded_at AS first_loaded_at, b.loaded_at AS last_loaded_at,
       a.confirmed_cases AS first_confirmed_cases, b.confirmed_cases AS last_confirmed_cases, a.deaths AS first_deaths, b.deaths AS last_deaths
FROM rk a JOIN rk b ON a.geo_id = b.geo_id AND a.date = b.date AND b.l = 1
WHERE a.f = 1 AND a.deliveries >= 2
