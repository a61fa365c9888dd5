-- The outcome of each trading day of the delivery's date range.
WITH days AS (
    SELECT trade_date AS file_date, object_key,
           (SELECT count(*) FROM {ingest_bars} b WHERE b.file_date = trade_date) AS n_rows,
           CASE WHEN object_key IS NULL OR read_error IS NOT NULL THEN read_error
                WHEN list_contains(string_split(header_line, ','), 'ticker') THEN NULL
                ELSE 'no_ticker_col' END AS message
    FROM {trading_days}
    LEFT JOIN bar_files ON object_key = strftime(trade_date, '%Y/%m/%Y-%m-%d.csv.gz')
    WHERE trade_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-14'
)
SELECT file_date,
       CASE WHEN object_key IS NULL THEN 'MISSING'
            WHEN message IS NOT NULL THEN 'ERROR'
            WHEN n_rows = 0 THEN 'EMPTY'
            ELSE 'OK' END AS status,
       n_rows, message
FROM days
