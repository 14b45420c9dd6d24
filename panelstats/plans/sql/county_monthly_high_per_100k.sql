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
highs AS (
  SELECT geo_id, arg_max(state_name, (date, state_name)) AS state_name, CAST(year(date) AS BIGINT) AS year,
         CAST(month(date) AS BIGINT) AS month, MAX(date) AS date, MAX(confirmed_cases) AS highest_monthly_confirmed_cases
  FROM cur GROUP BY geo_id, year(date), month(date)
)
SELECT h.geo_id, h.year, h.month, h.highest_monthly_confirmed_cases, pop.population,
       h.highest_monthly_confirmed_cases * 100000 / NULLIF(CAST(pop.population AS DOUBLE), 0) AS rate_per_100k
FROM highs h LEFT JOIN pop ON pop.geo_id = h.geo_id AND pop.year = LEAST(GREATEST(h.year, 2019), 2022)
ORDER BY rate_per_100k DESC NULLS LAST, h.geo_id, h.year, h.month
