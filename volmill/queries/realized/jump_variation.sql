-- Semivariances and bipower variation of five-minute returns.
SELECT symbol, trade_date, count(*) AS n_ret, sum(r ** 2) AS rv,
       sum(greatest(r, 0) ** 2) AS rv_up, sum(least(r, 0) ** 2) AS rv_down,
       pi() / 2 * sum(abs(r * previous_r)) AS bipower,
       CASE WHEN rv > 0 THEN greatest((rv - bipower) / rv, 0) END AS jump_share
FROM (
    SELECT *, lag(r) OVER (PARTITION BY symbol, trade_date ORDER BY t_bucket) AS previous_r
    FROM {bucket_returns}
    WHERE k = 5 AND r IS NOT NULL
)
GROUP BY symbol, trade_date
HAVING count(*) >= 2
