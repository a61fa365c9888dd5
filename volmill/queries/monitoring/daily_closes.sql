-- Each symbol's last positive one-minute close of a day.
SELECT symbol, trade_date, arg_max(close_k, t_bucket) AS close
FROM {bucket_returns}
WHERE k = 1 AND close_k > 0
GROUP BY ALL
