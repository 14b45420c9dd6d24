SELECT state_name, MAX(date) AS latest_date, MAX(loaded_at) AS latest_loaded_at, CAST(COUNT(DISTINCT geo_id) AS BIGINT) AS counties
FROM county_daily GROUP BY state_name
