WITH panel AS (SELECT DISTINCT * FROM state_daily)
SELECT state_name, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(date_trunc('month', date) AS DATE) AS month_start, strftime(date, '%Y-%m') AS month_label
FROM panel
