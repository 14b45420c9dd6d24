WITH r AS (SELECT *, CASE WHEN geo_id IS NULL THEN 'missing_geo_id' WHEN confirmed_cases IS NULL THEN 'missing_cases' WHEN confirmed_cases < 0 OR deaths < 0 THEN 'negative_count' WHEN date > CAST(timezone('UTC', loaded_at) AS DATE) THEN 'future_date' END AS reason FROM county_daily)
SELECT geo_id, date, state_name, county, confirmed_cases, deaths, loaded_at, reason FROM r WHERE reason IS NOT NULL
