-- Versions of each county-day's counts: runs of equal deliveries in delivery order.
WITH usable AS (
  SELECT geo_id, date, loaded_at, confirmed_cases, deaths
  FROM county_daily
  WHERE geo_id IS NOT NULL AND confirmed_cases >= 0 AND coalesce(deaths, 0) >= 0
    AND date <= CAST(loaded_at AT TIME ZONE 'UTC' AS date)
), deliveries AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY geo_id, date, loaded_at ORDER BY confirmed_cases DESC, deaths DESC NULLS LAST) = 1
), openings AS (
  SELECT * FROM deliveries
  WINDOW turn AS (PARTITION BY geo_id, date ORDER BY loaded_at)
  QUALIFY row_number() OVER turn = 1
    OR confirmed_cases <> lag(confirmed_cases) OVER turn
    OR deaths IS DISTINCT FROM lag(deaths) OVER turn
)
SELECT geo_id, date, CAST(row_number() OVER turn AS integer) AS version, confirmed_cases, deaths,
  loaded_at AS valid_from, lead(loaded_at) OVER turn AS valid_to
FROM openings
WINDOW turn AS (PARTITION BY geo_id, date ORDER BY loaded_at)
