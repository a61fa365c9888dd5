-- Implied volatility less the latest monthly realized volatility of at most a week before.
SELECT stocks_id, c_date, ticker, iv,
       max(trade_date) AS rv_date, arg_max(vol_21, trade_date) AS realized_vol, iv - realized_vol AS spread
FROM {monthly_implied_vol}
NATURAL LEFT JOIN {day_tickers}
LEFT JOIN (SELECT * FROM {rolling_realized_vol} WHERE vol_21 IS NOT NULL)
  ON symbol = ticker AND trade_date BETWEEN c_date - 7 AND c_date
GROUP BY stocks_id, c_date, ticker, iv
