-- The quotes that a backfill of 2006 to 2025 lands.
SELECT *
FROM main.option_quotes
WHERE symbol IN (SELECT symbol FROM {load_universe} WHERE feed = 'options')
  AND year(c_date) BETWEEN 2006 AND 2025
  AND dte BETWEEN 0 AND 520
  AND CASE call_put WHEN 'C' THEN delta WHEN 'P' THEN -delta END BETWEEN 0.2 AND 0.8
QUALIFY ingest_seq = min(ingest_seq) OVER (
    PARTITION BY symbol, c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put
)
