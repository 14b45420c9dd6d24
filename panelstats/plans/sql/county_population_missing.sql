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
pop AS (
  SELECT geo_id, year, arg_max(population, (published_at, population)) AS population, MAX(published_at) AS published_at
  FROM county_population GROUP BY geo_id, year
),
lst AS (SELECT geo_id, arg_max(state_name, (date, state_name)) AS state_name FROM cur GROUP BY geo_id),
yrs AS (SELECT * FROM (VALUES (2019), (2020), (2021), (2022)) AS t(year))
SELECT l.geo_id, l.state_name, CAST(y.year AS INTEGER) AS year,
       CASE WHEN p.geo_id IS NULL THEN 'absent' WHEN p.population IS NULL THEN 'null' ELSE 'zero' END AS reason
FROM lst l CROSS JOIN yrs y LEFT JOIN pop p ON p.geo_id = l.geo_id AND p.year = y.year
WHERE p.geo_id IS NULL OR p.population IS NULL OR p.population = 0
