-- Daily statistics in the mean form, for the session of the enclosing statement.
SELECT symbol, trade_date, k, count(*) AS n_buckets, count(r) AS n_ret,
       avg(r ** 2) AS rv, sqrt(rv) AS sigma_daily, sqrt(rv * 252 * 1440 / k) AS sigma_annualized
FROM {session_buckets}
GROUP BY symbol, trade_date, k
