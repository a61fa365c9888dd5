-- The overnight definition over all bars, beside its value over the bars that were not late.
WITH flagged AS (
    WITH minute_bars AS (SELECT * REPLACE (file_date AS source_file) FROM {dated_bars})
    SELECT *, source_file IS NULL OR source_file > trade_date AS is_late FROM {normalize_bars}
), first_result AS (
    WITH minute_bars AS (
        SELECT symbol AS ticker, epoch_ms AS window_start, close, source_file FROM flagged WHERE NOT is_late
    )
    SELECT symbol, trade_date, k, rv AS rv_before, true AS was_stored FROM {realized_vol_overnight_sum}
), late AS (
    SELECT symbol, trade_date,
           count(*) FILTER (is_late AND CAST(ts_ny AS TIME) BETWEEN '09:30' AND '16:00:59.999') AS n_late_in_session
    FROM flagged
    GROUP BY ALL
)
SELECT * EXCLUDE (was_stored),
       CASE WHEN was_stored IS NULL THEN 'inserted'
            WHEN n_late_in_session > 0 THEN 'corrected'
            WHEN lag(n_late_in_session) OVER (PARTITION BY symbol, k ORDER BY trade_date) > 0 THEN 'next_session'
            ELSE 'kept' END AS action
FROM {realized_vol_overnight_sum}
NATURAL JOIN late
NATURAL LEFT JOIN first_result
