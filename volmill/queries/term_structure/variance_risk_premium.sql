-- Implied less realized variance over the life of each expired curve.
WITH days AS {daily_variance}
SELECT stocks_id, c_date, expiration_date, ticker, count(*) AS n_days,
       iv_atm ** 2 AS implied_var, 252 * avg(variance) AS realized_var, implied_var - realized_var AS premium
FROM {atm_vol}
NATURAL JOIN {day_tickers}
JOIN days ON symbol = ticker AND trade_date > c_date AND trade_date <= expiration_date
WHERE expiration_date <= (SELECT max(trade_date) FROM days)
GROUP BY stocks_id, c_date, expiration_date, ticker, iv_atm
