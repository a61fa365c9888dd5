-- Listed symbols against delivered symbols, per feed.
WITH mentions AS (
    SELECT feed, symbol, true AS listed FROM {load_universe}
    UNION ALL SELECT 'options', symbol, false FROM option_quotes
    UNION ALL SELECT 'bars', upper(ticker), false FROM minute_bars
)
SELECT feed, symbol, bool_or(listed) AS listed, count(*) FILTER (NOT listed) AS n_rows
FROM mentions
WHERE symbol IS NOT NULL
GROUP BY ALL
