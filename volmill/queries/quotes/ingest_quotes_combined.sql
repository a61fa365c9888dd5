-- The pull with one copy of each quote across all symbols.
SELECT *
FROM {ingest_quotes}
QUALIFY ingest_seq = min(ingest_seq) OVER (
    PARTITION BY c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put
)
