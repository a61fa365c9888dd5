-- Bars on the exchange's clock. The digit count of an epoch gives its unit.
WITH timed AS (
    SELECT *, CAST(rpad(digits, 13, '0') AS BIGINT) AS millis
    FROM (SELECT *, CAST(window_start AS VARCHAR) AS digits FROM minute_bars WHERE window_start > 0)
    WHERE length(digits) IN (10, 13, 16, 19)
)
SELECT upper(ticker) AS symbol,
       millis AS epoch_ms,
       timezone('America/New_York', make_timestamptz(millis * 1000)) AS ts_ny,
       CAST(ts_ny AS DATE) AS trade_date,
       CASE WHEN isfinite(close) THEN close END AS close,
       source_file
FROM timed
WHERE ticker IS NOT NULL AND millis <= 4102444800000
