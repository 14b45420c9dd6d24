SELECT DISTINCT state_name FROM state_daily
