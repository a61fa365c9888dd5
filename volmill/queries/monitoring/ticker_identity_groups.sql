-- Everything that each underlying reaches through shared tickers.
WITH RECURSIVE uses AS (
    SELECT DISTINCT stocks_id, upper(symbol) AS ticker
    FROM option_quotes
    WHERE stocks_id IS NOT NULL AND symbol IS NOT NULL
), reach (origin, stocks_id) AS (
    SELECT stocks_id, stocks_id FROM uses
    UNION
    SELECT origin, other.stocks_id FROM reach JOIN uses USING (stocks_id) JOIN uses other USING (ticker)
)
SELECT origin AS stocks_id, min(stocks_id) AS group_id,
       count(DISTINCT stocks_id) AS n_underlyings, count(DISTINCT ticker) AS n_tickers
FROM reach
JOIN uses USING (stocks_id)
GROUP BY origin
