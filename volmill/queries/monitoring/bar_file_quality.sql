-- Each bar file's rows, and those that are placed, late, in the session and without a usable close.
WITH files AS (SELECT source_file, file_date, count(*) AS n_rows FROM {dated_bars} GROUP BY ALL), placed AS (
    SELECT *, CAST(ts_ny AS TIME) BETWEEN TIME '09:29' AND TIME '15:59' AS in_session FROM {normalize_bars}
)
SELECT source_file, n_rows, count(symbol) AS n_placed,
       count(symbol) FILTER (file_date IS NULL OR file_date > trade_date) AS n_late,
       count(symbol) FILTER (in_session) AS n_in_session,
       count(symbol) FILTER (in_session AND (close > 0) IS NOT TRUE) AS n_bad_closes
FROM files
LEFT JOIN placed USING (source_file)
GROUP BY source_file, n_rows
