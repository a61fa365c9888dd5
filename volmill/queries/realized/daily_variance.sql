-- Each symbol's summed squared five-minute returns per day.
SELECT symbol, trade_date, sum(r ** 2) AS variance FROM {bucket_returns} WHERE k = 5 AND r IS NOT NULL GROUP BY ALL
