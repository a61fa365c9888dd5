-- Quotes that were delivered in several versions.
SELECT stocks_id, c_date, expiration_date, option_symbol, price_strike, call_put,
       count(*) AS n_copies,
       count(DISTINCT (iv, delta, vega, bid, ask, underlying_price, dte)) AS n_versions,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       first(iv ORDER BY ingest_seq) AS first_iv, last(iv ORDER BY ingest_seq) AS last_iv
FROM option_quotes
GROUP BY ALL
HAVING n_versions >= 2
