WITH d AS (SELECT state_name, CAST(timezone('UTC', loaded_at) AS DATE) - date AS delay FROM county_daily)
SELECT state_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE delay > 2) AS BIGINT) AS late_rows,
       CAST(MAX(delay) AS BIGINT) AS max_delay_days FROM d GROUP BY state_name
