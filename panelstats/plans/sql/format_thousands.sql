WITH panel AS (SELECT DISTINCT * FROM state_daily),
ratios AS (SELECT state_name, date, confirmed_cases / NULLIF(CAST(deaths AS DOUBLE), 0) AS ratio FROM panel)
SELECT state_name, date, ratio, format('{:,}', CAST(trunc(ratio) AS BIGINT)) AS label FROM ratios
