WITH panel AS (SELECT DISTINCT * FROM state_daily),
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
)
SELECT p.state_name, p.date, p.confirmed_cases, d.population
FROM panel p LEFT JOIN dim d ON d.state_name = p.state_name
