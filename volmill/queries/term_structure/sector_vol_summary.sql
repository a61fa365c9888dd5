-- 30-day volatility per day, by sector and overall.
WITH sectors AS (
    SELECT upper(regexp_replace(symbol, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS ticker,
           min(sector) AS sector
    FROM watchlist
    WHERE ticker <> ''
    GROUP BY ALL
)
SELECT c_date, CASE grouping(sector) WHEN 0 THEN 'sector' ELSE 'all' END AS scope, sector,
       count(*) AS n_underlyings, avg(iv) AS mean_iv, median(iv) AS median_iv
FROM {monthly_implied_vol}
NATURAL LEFT JOIN {day_tickers}
NATURAL LEFT JOIN sectors
GROUP BY c_date, ROLLUP (sector)
