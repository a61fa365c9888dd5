-- Runs of an underlying's days under one ticker.
WITH days AS (
    SELECT *, max(c_date) OVER (PARTITION BY stocks_id) AS latest,
           rank() OVER (PARTITION BY stocks_id ORDER BY c_date)
               - rank() OVER (PARTITION BY stocks_id, ticker ORDER BY c_date) AS run
    FROM {day_tickers}
)
SELECT stocks_id, ticker, min(c_date) AS first_date, max(c_date) AS last_date, count(*) AS n_days,
       bool_or(c_date = latest) AS is_current
FROM days
GROUP BY stocks_id, ticker, run
