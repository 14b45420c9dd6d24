SELECT DISTINCT date, state_name, state_fips_code, confirmed_cases, deaths FROM state_daily
