-- The kept lines of all trading days as bars, from either file layout.
SELECT file_date, ticker,
       coalesce(whole['window_start'], whole['t']) AS window_start,
       coalesce(number['open'], number['o']) AS open,
       coalesce(number['high'], number['h']) AS high,
       coalesce(number['low'], number['l']) AS low,
       coalesce(number['close'], number['c']) AS close,
       coalesce(whole['volume'], whole['v']) AS volume,
       coalesce(whole['transactions'], whole['n']) AS transactions
FROM {kept_bar_lines}
