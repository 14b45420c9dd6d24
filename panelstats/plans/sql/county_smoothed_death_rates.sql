-- Each county's death rate, drawn towards its state's by how far chance could explain the difference.
WITH usable AS (
  SELECT * FROM county_daily
  WHERE confirmed_cases >= 0 AND coalesce(deaths, 0) >= 0 AND date <= CAST(loaded_at AT TIME ZONE 'UTC' AS date)
), latest AS (
  SELECT * FROM usable WHERE geo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY geo_id, date ORDER BY loaded_at DESC, confirmed_cases DESC, deaths DESC NULLS LAST, state_name DESC) = 1
), deaths AS (
  SELECT geo_id, state_name, deaths FROM latest WHERE deaths IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY date DESC) = 1
), estimates AS (
  SELECT * FROM county_population QUALIFY row_number() OVER (PARTITION BY geo_id, year ORDER BY published_at DESC) = 1
), residents AS (
  SELECT geo_id, population FROM estimates WHERE population > 0 QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY year DESC) = 1
), rates AS (
  SELECT *, deaths / population AS r, sum(deaths) OVER own / sum(population) OVER own AS m
  FROM deaths JOIN residents USING (geo_id) WINDOW own AS (PARTITION BY state_name)
), spreads AS (
  SELECT *, greatest(sum(population * (r - m) ** 2) OVER own / sum(population) OVER own - m / avg(population) OVER own, 0) AS v
  FROM rates WINDOW own AS (PARTITION BY state_name)
)
SELECT geo_id, state_name, deaths, population, 100000 * r AS deaths_per_100k,
  100000 * CASE WHEN v = 0 THEN m ELSE m + (r - m) * v / (v + m / population) END AS smoothed_per_100k
FROM spreads
