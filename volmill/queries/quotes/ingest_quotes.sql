-- The first selected copy of each quote of the first quarter's pull, per symbol.
SELECT *
FROM {extract_chain}
QUALIFY ingest_seq = min(ingest_seq) OVER (
    PARTITION BY symbol, c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put
)
