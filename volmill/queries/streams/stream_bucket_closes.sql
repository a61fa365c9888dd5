-- The latest close of every five-minute clock bucket.
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts_ny) AS t_bucket, max(epoch_ms) AS last_epoch_ms,
       first(close ORDER BY epoch_ms DESC, close DESC NULLS LAST) AS close_k, count(*) AS n_bars
FROM {normalize_bars}
WHERE CAST(ts_ny AS TIME) BETWEEN TIME '09:30' AND TIME '16:00:59.999'
GROUP BY ALL
