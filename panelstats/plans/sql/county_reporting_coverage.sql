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
firsts AS (SELECT state_name, geo_id, MIN(date) AS date FROM cur GROUP BY state_name, geo_id),
started AS (SELECT state_name, date, COUNT(*) AS n FROM firsts GROUP BY state_name, date),
rep AS (SELECT state_name, date, COUNT(*) AS n FROM cur GROUP BY state_name, date),
spans AS (SELECT state_name, MIN(date) AS a, MAX(date) AS b FROM cur GROUP BY state_name),
days AS (SELECT state_name, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM spans),
cov AS (
  SELECT d.state_name, d.date,
         CAST(SUM(COALESCE(s.n, 0)) OVER (PARTITION BY d.state_name ORDER BY d.date) AS BIGINT) AS counties_started,
         CAST(COALESCE(r.n, 0) AS BIGINT) AS counties_reporting
  FROM days d LEFT JOIN started s ON s.state_name = d.state_name AND s.date = d.date
              LEFT JOIN rep r ON r.state_name = d.state_name AND r.date = d.date
)
SELECT state_name, date, counties_started, counties_reporting, counties_reporting / NULLIF(CAST(counties_started AS DOUBLE), 0) AS coverage FROM cov
