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
spans AS (SELECT geo_id, MIN(date) AS a, MAX(date) AS b FROM cur GROUP BY geo_id),
days AS (SELECT geo_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM spans),
filled AS (
  SELECT d.geo_id, d.date,
         LAST_VALUE(c.confirmed_cases IGNORE NULLS) OVER (PARTITION BY d.geo_id ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS confirmed_cases
  FROM days d LEFT JOIN cur c ON c.geo_id = d.geo_id AND c.date = d.date
)
SELECT geo_id, date, confirmed_cases,
       (confirmed_cases - LAG(confirmed_cases, 7) OVER (PARTITION BY geo_id ORDER BY date)) / 7.0 AS new_cases_7d_avg
FROM filled
