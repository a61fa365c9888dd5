-- The landed quotes, plus the fetched first copies that are in the delta band and not yet landed.
WITH fetched AS (
    SELECT DISTINCT ON (c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put)
           * EXCLUDE (response_id, item_no, symbol)
    FROM {land_quote_responses}
    ORDER BY response_id, item_no
), offered AS (
    SELECT * EXCLUDE (ingest_seq, symbol), 'landed' AS origin FROM {dedup_quotes}
    UNION ALL
    SELECT *, 'response' FROM fetched
    WHERE CASE call_put WHEN 'C' THEN delta WHEN 'P' THEN -delta END BETWEEN 0.2 AND 0.8
)
SELECT DISTINCT ON (c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put) *
FROM offered
ORDER BY origin
