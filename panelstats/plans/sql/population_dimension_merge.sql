WITH usable AS (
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
)
SELECT state_name, year, arg_max(population, (fetched_at, population)) AS population,
       arg_max(fetch_id, (fetched_at, population)) AS fetch_id
FROM records WHERE population IS NOT NULL GROUP BY state_name, year
