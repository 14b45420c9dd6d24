-- Count, mean and sample deviation of every county's changes of both counters.
WITH latest AS (
  SELECT * FROM county_daily
  WHERE geo_id IS NOT NULL AND confirmed_cases >= 0 AND coalesce(deaths, 0) >= 0
    AND date <= CAST(loaded_at AT TIME ZONE 'UTC' AS date)
  QUALIFY row_number() OVER (PARTITION BY geo_id, date ORDER BY loaded_at DESC, confirmed_cases DESC, deaths DESC NULLS LAST) = 1
), changes AS (
  SELECT geo_id, unnest(['confirmed_cases', 'deaths']) AS measure,
    unnest([confirmed_cases - lag(confirmed_cases) OVER turn, deaths - lag(deaths) OVER turn]) AS change
  FROM latest WINDOW turn AS (PARTITION BY geo_id ORDER BY date)
)
SELECT geo_id, measure, count(change) AS changes, avg(change) AS mean_change, stddev_samp(change) AS stddev_change
FROM changes GROUP BY ALL
