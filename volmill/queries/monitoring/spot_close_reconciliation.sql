-- The median spot of each underlying's day against its ticker's close.
SELECT stocks_id, c_date, ticker, spot, close AS bar_close, spot / close AS ratio
FROM (SELECT stocks_id, c_date, median(s) AS spot FROM {atm_vol} GROUP BY ALL)
NATURAL LEFT JOIN {day_tickers}
LEFT JOIN {daily_closes} ON symbol = ticker AND trade_date = c_date
