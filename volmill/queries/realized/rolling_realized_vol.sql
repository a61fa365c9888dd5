-- Trailing means of daily variance, and its exponentially weighted mean written out term by term.
WITH days AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n FROM {daily_variance})
SELECT d.symbol, d.trade_date,
       sqrt(252 * d.variance) AS vol_1,
       CASE WHEN d.n >= 5 THEN sqrt(252 * avg(h.variance) FILTER (h.n > d.n - 5)) END AS vol_5,
       CASE WHEN d.n >= 21 THEN sqrt(252 * avg(h.variance) FILTER (h.n > d.n - 21)) END AS vol_21,
       sqrt(252 * sum(h.variance * CASE h.n WHEN 1 THEN 1 ELSE 0.06 END * 0.94 ** (d.n - h.n))) AS vol_ewma
FROM days d
JOIN days h ON h.symbol = d.symbol AND h.n <= d.n
GROUP BY d.symbol, d.trade_date, d.variance, d.n
