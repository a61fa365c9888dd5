-- Mean squared return per symbol and time of day.
SELECT symbol, CAST(CAST(t_bucket AS TIME) AS VARCHAR)[:5] AS bucket_time,
       count(*) AS n_ret, avg(r ** 2) AS mean_sq_return,
       mean_sq_return / nullif(sum(mean_sq_return) OVER (PARTITION BY symbol), 0) AS variance_share
FROM {gapless_returns}
GROUP BY symbol, bucket_time
