WITH days AS (SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
hol AS (SELECT holiday_date, min(holiday_name) AS holiday_name FROM holiday_dates GROUP BY holiday_date)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, year(full_date) AS year,
  month(full_date) AS month, day(full_date) AS day, quarter(full_date) AS quarter, weekofyear(full_date) AS week_of_year,
  dayofweek(full_date) + 1 AS day_of_week, dayname(full_date) AS day_name, monthname(full_date) AS month_name,
  dayofweek(full_date) IN (0, 6) AS is_weekend, h.holiday_date IS NOT NULL AS is_holiday, h.holiday_name
FROM days LEFT JOIN hol h ON h.holiday_date = days.full_date
