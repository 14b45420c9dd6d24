WITH panel AS (SELECT DISTINCT * FROM state_daily),
highs AS (
  SELECT state_name, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
         MAX(date) AS date, MAX(confirmed_cases) AS highest_monthly_confirmed_cases
  FROM panel GROUP BY state_name, year(date), month(date)
),
usable AS (
  SELECT fetch_id, fetched_at, payload FROM population_payloads
  WHERE http_status = 200 AND json_valid(payload)
    AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
),
records AS (
  SELECT fetch_id, fetched_at,
         json_extract_string(rec, '$.State') AS state_name,
         CAST(trunc(TRY_CAST(json_extract_string(rec, '$."ID Year"') AS DECIMAL(38, 9))) AS BIGINT) AS year,
         json_extract_string(rec, '$.Population') AS population_raw,
         CAST(trunc(TRY_CAST(json_extract_string(rec, '$.Population') AS DECIMAL(38, 9))) AS BIGINT) AS population
  FROM (SELECT fetch_id, fetched_at, unnest(json_extract(payload, '$.data[*]')) AS rec FROM usable)
),
latest AS (SELECT arg_max(fetch_id, fetched_at) AS fetch_id FROM usable),
dim AS (
  SELECT state_name, year, population FROM records
  WHERE fetch_id = (SELECT fetch_id FROM latest) AND population IS NOT NULL
),
rates AS (
  SELECT h.state_name, h.highest_monthly_confirmed_cases / NULLIF(CAST(d.population AS DOUBLE), 0) AS rate
  FROM highs h LEFT JOIN dim d ON d.state_name = h.state_name
)
SELECT state_name, AVG(rate) AS mean_per_capita, MAX(rate) AS max_per_capita FROM rates
GROUP BY state_name ORDER BY max_per_capita DESC NULLS LAST, state_name
