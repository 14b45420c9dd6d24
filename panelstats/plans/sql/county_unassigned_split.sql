-- Month-end levels of every county and of each state's unassigned rows, and the latter dealt out.
WITH usable AS (
  SELECT *, coalesce(CAST(geo_id AS varchar), 'open ' || state_name) AS series
  FROM county_daily
  WHERE confirmed_cases >= 0 AND coalesce(deaths, 0) >= 0 AND date <= CAST(loaded_at AT TIME ZONE 'UTC' AS date)
), latest AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY loaded_at DESC, confirmed_cases DESC, deaths DESC NULLS LAST, state_name DESC) = 1
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS date) AS month FROM latest
), levels AS (
  SELECT l.series, any_value(l.geo_id) AS geo_id, m.month, max_by(l.state_name, l.date) AS state_name,
    max_by(l.confirmed_cases, l.date) AS cases, coalesce(max_by(l.deaths, l.date) FILTER (l.deaths IS NOT NULL), 0) AS deaths
  FROM latest l JOIN months m ON l.date < m.month + INTERVAL 1 MONTH GROUP BY l.series, m.month
), long AS (
  SELECT geo_id, month, state_name, unnest(['confirmed_cases', 'deaths']) AS measure, unnest([cases, deaths]) AS assigned FROM levels
), shares AS (
  SELECT c.*, coalesce(u.assigned, 0) AS waiting, sum(c.assigned) OVER (PARTITION BY c.state_name, c.month, c.measure) AS total
  FROM (SELECT * FROM long WHERE geo_id IS NOT NULL) c
  LEFT JOIN (SELECT * FROM long WHERE geo_id IS NULL) u USING (state_name, month, measure)
), parts AS (
  SELECT *, CASE WHEN total > 0 THEN waiting * assigned // total ELSE 0 END AS part, CASE WHEN total > 0 THEN waiting * assigned % total ELSE 0 END AS rest FROM shares
)
SELECT geo_id, strftime(month, '%Y-%m') AS month, measure, state_name, assigned,
  CAST(part + CASE WHEN total > 0 AND row_number() OVER (PARTITION BY state_name, month, measure ORDER BY rest DESC, geo_id)
    <= waiting - sum(part) OVER (PARTITION BY state_name, month, measure) THEN 1 ELSE 0 END AS bigint) AS added
FROM parts
