-- The main definition over all bars, beside its value over the bars that were not late.
WITH flagged AS (
    WITH minute_bars AS (SELECT * REPLACE (file_date AS source_file) FROM {dated_bars})
    SELECT *, source_file IS NULL OR source_file > trade_date AS is_late FROM {normalize_bars}
), first_result AS (
    WITH minute_bars AS (
        SELECT symbol AS ticker, epoch_ms AS window_start, close, source_file FROM flagged WHERE NOT is_late
    )
    SELECT symbol, trade_date, k, rv AS rv_before FROM {realized_vol_anchored_mean}
)
SELECT *
FROM {realized_vol_anchored_mean}
NATURAL JOIN (SELECT symbol, trade_date, count(*) FILTER (is_late) AS n_late FROM flagged GROUP BY ALL)
NATURAL LEFT JOIN first_result
