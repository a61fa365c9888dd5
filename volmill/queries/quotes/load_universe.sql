-- The symbols of each feed.
WITH stripped AS (
    SELECT regexp_replace(symbol, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS symbol FROM watchlist
)
SELECT 'options' AS feed, symbol FROM stripped WHERE symbol <> ''
UNION
SELECT 'bars', upper(symbol) FROM stripped WHERE symbol <> ''
