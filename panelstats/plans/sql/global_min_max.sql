SELECT MIN(confirmed_cases) AS min_value, MAX(confirmed_cases) AS max_value FROM state_daily
