-- The first copy of each quote by position, with the at-the-money volatility that those copies give its curve.
WITH option_quotes AS MATERIALIZED (
    SELECT *, count(*) OVER copies AS n_copies
    FROM {placed_file_rows}
    WINDOW copies AS (PARTITION BY c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put)
    QUALIFY ingest_seq = min(ingest_seq) OVER copies
)
SELECT option_quotes.* EXCLUDE (ingest_seq), iv_atm
FROM option_quotes
LEFT JOIN {atm_vol} USING (stocks_id, c_date, expiration_date)
