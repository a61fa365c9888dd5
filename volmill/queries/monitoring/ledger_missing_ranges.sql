-- Runs of days that failed and never succeeded, found day by day.
WITH days AS (
    SELECT symbol, dte_lo, dte_hi, abs_lo, abs_hi, upper(status) AS status,
           CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM {ledger_ranges}
    WHERE symbol IS NOT NULL
), missing AS (
    SELECT * EXCLUDE (status) FROM days WHERE status LIKE 'ERR%'
    EXCEPT
    SELECT * EXCLUDE (status) FROM days WHERE status LIKE 'OK%'
), runs AS (
    SELECT *, day - CAST(rank() OVER (PARTITION BY symbol, dte_lo, dte_hi, abs_lo, abs_hi ORDER BY day) AS INT) AS run
    FROM missing
)
SELECT symbol, dte_lo, dte_hi, abs_lo, abs_hi,
       min(day) AS range_start, max(day) AS range_end, CAST(count(*) AS INT) AS n_days
FROM runs
GROUP BY symbol, dte_lo, dte_hi, abs_lo, abs_hi, run
