-- One-minute returns beyond 3% that the next return reverses.
SELECT symbol, trade_date, t_bucket, close_k, r, next_r, (r ** 2 + next_r ** 2) / variance AS variance_share
FROM (
    SELECT *, lead(r) OVER (same_day ORDER BY t_bucket) AS next_r, sum(r ** 2) OVER same_day AS variance
    FROM {bucket_returns}
    WHERE k = 1
    WINDOW same_day AS (PARTITION BY symbol, trade_date)
)
WHERE (r > 0.03 AND next_r < -0.03) OR (r < -0.03 AND next_r > 0.03)
