-- The main realized volatility, over the freshly landed bars.
WITH minute_bars AS (SELECT *, '' AS source_file FROM {ingest_bars})
SELECT * FROM {realized_vol_anchored_mean}
