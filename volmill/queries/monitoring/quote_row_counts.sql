-- Quotes per symbol and in total.
SELECT 'symbol' AS scope, symbol, count(*) AS n FROM option_quotes GROUP BY symbol
UNION ALL
SELECT 'total', NULL, count(*) FROM option_quotes
