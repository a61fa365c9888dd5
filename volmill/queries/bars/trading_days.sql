-- The weekdays from 2005 to 2025 that are no holiday.
SELECT CAST(day AS DATE) AS trade_date
FROM generate_series(DATE '2005-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (day)
WHERE isodow(day) <= 5 AND trade_date NOT IN (SELECT holiday_date FROM market_holidays)
