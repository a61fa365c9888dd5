-- The five-minute returns that follow directly on the bucket before.
SELECT *
FROM {bucket_returns}
WHERE k = 5
QUALIFY r IS NOT NULL AND t_bucket - lag(t_bucket) OVER (PARTITION BY symbol ORDER BY t_bucket) = INTERVAL 5 MINUTE
