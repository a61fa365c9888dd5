-- Each underlying's daily volatility at 30 days.
SELECT stocks_id, c_date, iv FROM {constant_maturity_vol} WHERE tenor_days = 30
