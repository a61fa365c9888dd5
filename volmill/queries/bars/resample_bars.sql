-- Longer bars from sound one-minute bars. The other prices pass through normalization packed as the file name.
WITH minute_bars AS (
    SELECT ticker, window_start, close, struct_pack(open, high, low, volume) AS source_file
    FROM main.minute_bars
    WHERE list_bool_and([coalesce(isfinite(p) AND p > 0, false) FOR p IN [open, high, low, close]]) AND low <= high
), kept AS (
    SELECT DISTINCT ON (symbol, epoch_ms) *
    FROM (SELECT *, unnest(source_file) FROM {normalize_bars})
    WHERE CAST(ts_ny AS TIME) BETWEEN TIME '09:30' AND TIME '15:59:59.999'
    ORDER BY close DESC, open DESC, high DESC, low DESC, volume DESC NULLS LAST
)
SELECT symbol, k, time_bucket(to_minutes(k), ts_ny, trade_date + TIME '09:30') AS t_bucket,
       arg_min(open, epoch_ms) AS open, max(high) AS high, min(low) AS low, arg_max(close, epoch_ms) AS close,
       CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest([5, 15, 30, 390]) AS k FROM kept)
GROUP BY ALL
