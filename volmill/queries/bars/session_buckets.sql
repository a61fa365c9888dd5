-- Bucket closes within the session (opens, ends) of the enclosing statement, with two kinds of return:
-- r within the day, and r_any since the previous bucket of any day.
WITH sampled AS (
    SELECT *, unnest([1, 5, 15, 30]) AS k
    FROM {normalize_bars}
    JOIN session ON CAST(ts_ny AS TIME) BETWEEN opens AND ends
), closes AS (
    SELECT symbol, trade_date, k, time_bucket(to_minutes(k), ts_ny, trade_date + opens) AS t_bucket,
           first(close ORDER BY epoch_ms DESC, close DESC NULLS LAST) AS close_k
    FROM sampled
    GROUP BY ALL
)
SELECT *,
       CASE WHEN close_k > 0 AND lag(close_k) OVER series > 0
            THEN ln(close_k / lag(close_k) OVER series) END AS r_any,
       CASE WHEN lag(trade_date) OVER series = trade_date THEN r_any END AS r
FROM closes
WINDOW series AS (PARTITION BY symbol, k ORDER BY t_bucket)
