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
q AS (
  SELECT geo_id, quantile_cont(confirmed_cases_day, 0.25) AS q1, quantile_cont(confirmed_cases_day, 0.75) AS q3
  FROM ch GROUP BY geo_id
),
s AS (
  SELECT c.geo_id, c.date, c.confirmed_cases_day AS delta, q.q1, q.q3,
         CASE WHEN c.confirmed_cases_day < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low'
              WHEN c.confirmed_cases_day > q.q3 + 1.5 * (q.q3 - q.q1) THEN 'high' END AS side
  FROM ch c JOIN q ON q.geo_id = c.geo_id
)
SELECT geo_id, date, delta, q1, q3, side FROM s WHERE side IS NOT NULL
