WITH valid AS (
  SELECT * FROM county_daily
  WHERE geo_id IS NOT NULL AND confirmed_cases IS NOT NULL AND confirmed_cases >= 0
    AND (deaths IS NULL OR deaths >= 0)
    AND date <= CAST(timezone('UTC', loaded_at) AS DATE)
),
cur AS (
  SELECT geo_id, date, state_name, county, confirmed_cases, deaths, loaded_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY geo_id, date
             ORDER BY loaded_at DESC, confirmed_cases DESC, deaths DESC NULLS LAST, state_name DESC, county DESC) AS rn
    FROM valid) WHERE rn = 1
),
pv AS (
  SELECT geo_id, date, confirmed_cases, deaths,
         LAG(confirmed_cases) OVER (PARTITION BY geo_id ORDER BY date) AS pc,
         LAG(deaths) OVER (PARTITION BY geo_id ORDER BY date) AS pd
  FROM cur
)
SELECT geo_id, date, 'confirmed_cases' AS measure, pc AS previous_value, confirmed_cases AS value, confirmed_cases - pc AS delta
FROM pv WHERE confirmed_cases < pc
UNION ALL
SELECT geo_id, date, 'deaths', pd, deaths, deaths - pd FROM pv WHERE deaths < pd
