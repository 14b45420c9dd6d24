WITH pop AS (
  SELECT geo_id, year, arg_max(population, (published_at, population)) AS population, MAX(published_at) AS published_at
  FROM county_population GROUP BY geo_id, year
)
SELECT geo_id, year, population, published_at FROM pop
