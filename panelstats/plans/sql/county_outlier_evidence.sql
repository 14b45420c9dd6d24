-- Changes over three deviations from their county's mean, each looked up in the feed and in its state.
WITH usable AS (
  SELECT * FROM county_daily
  WHERE confirmed_cases >= 0 AND coalesce(deaths, 0) >= 0 AND date <= CAST(loaded_at AT TIME ZONE 'UTC' AS date)
), latest AS (
  SELECT * FROM usable WHERE geo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY geo_id, date ORDER BY loaded_at DESC, confirmed_cases DESC, deaths DESC NULLS LAST, state_name DESC) = 1
), long AS (
  SELECT geo_id, state_name, date, date - lag(date) OVER turn AS gap_days, unnest(['confirmed_cases', 'deaths']) AS measure,
    unnest([confirmed_cases - lag(confirmed_cases) OVER turn, deaths - lag(deaths) OVER turn]) AS change
  FROM latest WINDOW turn AS (PARTITION BY geo_id ORDER BY date)
), scored AS (
  SELECT *, lead(change) OVER (PARTITION BY geo_id, measure ORDER BY date) AS next_change,
    change - avg(change) OVER own AS off, stddev_samp(change) OVER own AS sd
  FROM long WINDOW own AS (PARTITION BY geo_id, measure)
), found AS (SELECT *, sign(off) AS side FROM scored WHERE abs(off) > 3 * sd)
SELECT geo_id, state_name, date, measure, CAST(change AS bigint) AS change, CAST(next_change AS bigint) AS next_change, CAST(gap_days AS integer) AS gap_days,
  (SELECT count(DISTINCT CASE WHEN f.measure = 'deaths' THEN u.deaths ELSE u.confirmed_cases END) FROM usable u WHERE u.geo_id = f.geo_id AND u.date = f.date) AS versions,
  (SELECT count(s.change) FROM scored s WHERE s.state_name = f.state_name AND s.date = f.date AND s.measure = f.measure) AS state_changes,
  (SELECT count(*) FROM found o WHERE o.state_name = f.state_name AND o.date = f.date AND o.measure = f.measure AND o.side = f.side) AS state_outliers
FROM found f
