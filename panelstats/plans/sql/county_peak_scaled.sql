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
peaks AS (
  SELECT geo_id, arg_max(state_name, (date, state_name)) AS state_name, MAX(confirmed_cases) AS peak_confirmed_cases,
         MAX(date) AS last_date
  FROM cur GROUP BY geo_id
),
ext AS (SELECT MIN(peak_confirmed_cases) AS lo, MAX(peak_confirmed_cases) AS hi FROM peaks)
SELECT geo_id, state_name, peak_confirmed_cases,
       (peak_confirmed_cases - lo) / NULLIF(CAST(hi - lo AS DOUBLE), 0) AS normalized_value FROM peaks, ext
