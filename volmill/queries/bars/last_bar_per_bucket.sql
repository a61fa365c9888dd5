-- The latest bar of each clock bucket from 09:30 to 16:00:59. Of two at one instant the higher close counts.
SELECT symbol, trade_date, k, time_bucket(to_minutes(k), ts_ny) AS t_bucket, ts_ny, close
FROM (SELECT *, unnest([1, 5, 15, 30]) AS k FROM {normalize_bars})
WHERE CAST(ts_ny AS TIME) BETWEEN '09:30' AND '16:00:59.999'
QUALIFY row_number() OVER (PARTITION BY symbol, k, t_bucket ORDER BY epoch_ms DESC, close DESC NULLS LAST) = 1
