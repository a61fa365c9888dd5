-- The trading days between each two successive quoted trading days of an underlying.
WITH calendar AS (
    SELECT CAST(day AS DATE) AS c_date
    FROM (SELECT unnest(generate_series(min(c_date), max(c_date), INTERVAL 1 DAY)) AS day FROM option_quotes)
    WHERE isodow(day) <= 5 AND CAST(day AS DATE) NOT IN (SELECT holiday_date FROM market_holidays)
), present AS (
    SELECT stocks_id, c_date AS resumed, lag(c_date) OVER (PARTITION BY stocks_id ORDER BY c_date) AS stopped
    FROM (SELECT DISTINCT stocks_id, c_date FROM option_quotes NATURAL JOIN calendar WHERE stocks_id IS NOT NULL)
)
SELECT stocks_id, min(c_date) AS gap_start, max(c_date) AS gap_end, count(*) AS n_days
FROM present
JOIN calendar ON c_date > stopped AND c_date < resumed
GROUP BY stocks_id, resumed
