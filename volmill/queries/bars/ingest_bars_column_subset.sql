-- Only the time and the close, under their exact header names.
SELECT file_date, ticker,
       whole['window_start'] AS window_start, number['close'] AS close, whole['t'] AS t, number['c'] AS c,
       CASE WHEN t BETWEEN 0 AND 253402300799999 THEN epoch_ms(t) AT TIME ZONE 'UTC' END AS ts_utc
FROM {kept_bar_lines}
WHERE file_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-14'
