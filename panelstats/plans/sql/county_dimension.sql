WITH rows AS (SELECT * FROM county_daily WHERE geo_id IS NOT NULL),
lat AS (
  SELECT geo_id, county, state_name FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY geo_id ORDER BY loaded_at DESC, date DESC, county ASC, state_name ASC) AS rn FROM rows)
  WHERE rn = 1
),
agg AS (
  SELECT geo_id,
         MIN(date) FILTER (WHERE date <= CAST(timezone('UTC', loaded_at) AS DATE)) AS first_date,
         MAX(date) FILTER (WHERE date <= CAST(timezone('UTC', loaded_at) AS DATE)) AS last_date,
         CAST(COUNT(*) AS BIGINT) AS deliveries, CAST(COUNT(DISTINCT county) AS BIGINT) AS label_count
  FROM rows GROUP BY geo_id
)
SELECT a.geo_id, l.county, l.state_name, a.first_date, a.last_date, a.deliveries, a.label_count FROM agg a JOIN lat l ON l.geo_id = a.geo_id
