-- Runs of bars at most 15 minutes apart.
WITH starts AS (
    SELECT symbol, epoch_ms AS first_ms
    FROM (SELECT DISTINCT symbol, epoch_ms FROM {normalize_bars})
    QUALIFY coalesce(epoch_ms - lag(epoch_ms) OVER (PARTITION BY symbol ORDER BY epoch_ms) > 900000, true)
)
SELECT bars.symbol, first_ms, max(epoch_ms) AS last_ms, count(*) AS n_bars
FROM {normalize_bars} bars
ASOF JOIN starts ON bars.symbol = starts.symbol AND epoch_ms >= first_ms
GROUP BY ALL
