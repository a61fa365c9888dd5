-- Each day's volatility among the underlying's latest 252.
WITH days AS (SELECT *, row_number() OVER (PARTITION BY stocks_id ORDER BY c_date) AS n FROM {monthly_implied_vol})
SELECT d.stocks_id, d.c_date, d.iv, CAST(count(*) AS INT) AS n_obs,
       CASE WHEN max(h.iv) - min(h.iv) > 1e-9 THEN (d.iv - min(h.iv)) / (max(h.iv) - min(h.iv)) END AS iv_rank,
       count(*) FILTER (h.iv < d.iv - 1e-9) / count(*) AS iv_percentile
FROM days d
JOIN days h ON h.stocks_id = d.stocks_id AND h.n BETWEEN d.n - 251 AND d.n
GROUP BY d.stocks_id, d.c_date, d.iv
