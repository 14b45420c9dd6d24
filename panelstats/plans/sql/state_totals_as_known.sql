-- A snapshot of the feed for every month end, and in it each county's latest row for every report month.
WITH usable AS (
  SELECT *, date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS load_month
  FROM county_daily
  WHERE geo_id IS NOT NULL AND confirmed_cases >= 0 AND coalesce(deaths, 0) >= 0
    AND date <= CAST(loaded_at AT TIME ZONE 'UTC' AS date)
), months AS (
  SELECT CAST(unnest(generate_series((SELECT min(date_trunc('month', date)) FROM usable), (SELECT max(load_month) FROM usable), INTERVAL 1 MONTH)) AS date) AS month
), part AS (
  SELECT r.month AS report_month, k.month AS known_month, u.geo_id,
    max_by(u.state_name, (u.date, u.loaded_at, u.confirmed_cases, coalesce(u.deaths, -1))) AS state_name,
    max_by(u.confirmed_cases, (u.date, u.loaded_at, u.confirmed_cases, coalesce(u.deaths, -1))) AS confirmed_cases,
    max_by(coalesce(u.deaths, 0), (u.date, u.loaded_at, u.confirmed_cases, coalesce(u.deaths, -1))) AS deaths
  FROM months r JOIN months k ON r.month <= k.month
  JOIN usable u ON u.load_month <= k.month AND u.date < r.month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT state_name, report_month, known_month, CAST(sum(confirmed_cases) AS bigint) AS confirmed_cases,
  CAST(sum(deaths) AS bigint) AS deaths, count(*) AS counties
FROM part GROUP BY ALL
