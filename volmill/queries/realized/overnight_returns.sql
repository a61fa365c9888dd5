-- The one-minute returns that span a night.
WITH session AS (SELECT TIME '09:30' AS opens, TIME '16:00:59.999' AS ends)
SELECT symbol, trade_date,
       lag(trade_date) OVER (PARTITION BY symbol ORDER BY t_bucket) AS previous_date,
       r_any AS overnight_r,
       r_any ** 2 / nullif(sum(r_any ** 2) OVER (PARTITION BY symbol, trade_date), 0) AS variance_share
FROM {session_buckets}
WHERE k = 1
QUALIFY previous_date < trade_date AND r_any IS NOT NULL
