-- The first delivered copy of every quote.
SELECT * EXCLUDE (ingestion_id, received_at)
FROM option_quotes
QUALIFY ingest_seq = min(ingest_seq) OVER (
    PARTITION BY c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put
)
