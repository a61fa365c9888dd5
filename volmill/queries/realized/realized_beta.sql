-- Monthly beta and correlation against the index.
WITH returns AS {gapless_returns}
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, count(*) AS n_obs,
       sum(r * m) / nullif(sum(m * m), 0) AS beta,
       sum(r * m) / nullif(sqrt(sum(r * r) * sum(m * m)), 0) AS correlation
FROM returns
JOIN (SELECT t_bucket, r AS m FROM returns WHERE symbol = 'QZINDX') USING (t_bucket)
WHERE symbol <> 'QZINDX'
GROUP BY ALL
