-- The sum form over returns that may span a night.
WITH session AS (SELECT TIME '09:30' AS opens, TIME '16:00:59.999' AS ends)
SELECT symbol, trade_date, k, count(*) AS n_buckets, count(r_any) AS n_ret,
       sum(r_any ** 2) AS rv, sqrt(rv) AS sigma_daily, sqrt(rv * 252) AS sigma_annualized
FROM {session_buckets}
GROUP BY symbol, trade_date, k
