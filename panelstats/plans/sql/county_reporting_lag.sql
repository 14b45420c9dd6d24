WITH valid AS (
  SELECT * FROM county_daily
  WHERE geo_id IS NOT NULL AND confirmed_cases IS NOT NULL AND confirmed_cases >= 0
    AND (deaths IS NULL OR deaths >= 0)
    AND date <= CAST(timezone('UTC', loaded_at) AS DATE)
),
arrivals AS (
  SELECT geo_id, date, state_name,
         CAST(timezone('UTC', loaded_at) AS DATE) - date AS lag_days
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY geo_id, date
             ORDER BY loaded_at, state_name NULLS FIRST, county NULLS FIRST) AS rn
    FROM valid) WHERE rn = 1
),
marked AS (
  SELECT *, date > MAX(date) OVER (PARTITION BY geo_id) - INTERVAL 28 DAY AS recent FROM arrivals
)
SELECT geo_id,
       arg_max(state_name, date) AS state_name,
       COUNT(*) AS days_reported,
       quantile_cont(lag_days, 0.5) AS median_lag_days,
       quantile_cont(lag_days, 0.9) AS p90_lag_days,
       MAX(lag_days) AS max_lag_days,
       quantile_cont(lag_days, 0.5) FILTER (WHERE recent) AS recent_median_lag_days,
       quantile_cont(lag_days, 0.5) FILTER (WHERE NOT recent) AS earlier_median_lag_days,
       quantile_cont(lag_days, 0.5) FILTER (WHERE recent)
         - quantile_cont(lag_days, 0.5) FILTER (WHERE NOT recent) AS lag_trend_days
FROM marked
GROUP BY geo_id
