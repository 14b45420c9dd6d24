SELECT state_name, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COUNT(DISTINCT geo_id) AS BIGINT) AS counties, CAST(COUNT(*) FILTER (WHERE geo_id IS NULL) AS BIGINT) AS unassigned
FROM county_daily GROUP BY state_name, CAST(timezone('UTC', loaded_at) AS DATE)
