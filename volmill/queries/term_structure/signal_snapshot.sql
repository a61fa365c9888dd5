-- Each underlying's latest spread, from what had arrived by the date in the table named night.
WITH option_quotes AS (
    SELECT * FROM main.option_quotes WHERE CAST(timezone('UTC', received_at) AS DATE) <= (SELECT run_date FROM night)
), placed_bars AS (
    WITH minute_bars AS (SELECT * REPLACE (file_date AS source_file) FROM {dated_bars})
    SELECT * FROM {normalize_bars}
), minute_bars AS (
    SELECT symbol AS ticker, epoch_ms AS window_start, close, source_file
    FROM placed_bars
    WHERE trade_date = source_file AND trade_date <= (SELECT run_date FROM night)
)
SELECT *
FROM night, {implied_realized_spread}
QUALIFY c_date = max(c_date) OVER (PARTITION BY stocks_id)
