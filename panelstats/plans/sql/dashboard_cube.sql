-- New counts for nation, states and counties, by month, year and in all, each summed on its own.
WITH latest AS (
  SELECT * FROM county_daily
  WHERE geo_id IS NOT NULL AND confirmed_cases >= 0 AND coalesce(deaths, 0) >= 0
    AND date <= CAST(loaded_at AT TIME ZONE 'UTC' AS date)
  QUALIFY row_number() OVER (PARTITION BY geo_id, date ORDER BY loaded_at DESC, confirmed_cases DESC, deaths DESC NULLS LAST, state_name DESC) = 1
), changes AS (
  SELECT geo_id, state_name, date,
    confirmed_cases - lag(confirmed_cases) OVER turn AS cases, deaths - lag(deaths) OVER turn AS deaths
  FROM latest WINDOW turn AS (PARTITION BY geo_id ORDER BY date)
), placed AS (
  SELECT *, unnest(['nation', 'state', 'county']) AS area_level, unnest(['all', state_name, CAST(geo_id AS varchar)]) AS area FROM changes
), dated AS (
  SELECT *, unnest(['all', strftime(date, '%Y'), strftime(date, '%Y-%m')]) AS period FROM placed
)
SELECT area_level, area, period,
  CAST(coalesce(sum(cases) FILTER (cases > 0), 0) AS bigint) AS new_cases,
  CAST(coalesce(sum(deaths) FILTER (deaths > 0), 0) AS bigint) AS new_deaths,
  count(DISTINCT geo_id) AS counties
FROM dated GROUP BY ALL
