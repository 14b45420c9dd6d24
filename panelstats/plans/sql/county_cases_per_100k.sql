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
peaks AS (
  SELECT geo_id, arg_max(state_name, (date, state_name)) AS state_name, MAX(confirmed_cases) AS peak_confirmed_cases,
         MAX(date) AS last_date
  FROM cur GROUP BY geo_id
),
per100k AS (
  SELECT p.geo_id, p.state_name, p.peak_confirmed_cases, pop.population,
         p.peak_confirmed_cases * 100000 / NULLIF(CAST(pop.population AS DOUBLE), 0) AS cases_per_100k
  FROM peaks p LEFT JOIN pop
    ON pop.geo_id = p.geo_id AND pop.year = LEAST(GREATEST(year(p.last_date), 2019), 2022)
)
SELECT geo_id, state_name, peak_confirmed_cases, population, cases_per_100k FROM per100k
