-- Each side's volatility at deltas of 25% and 50%, between the neighbouring points.
WITH points AS (
    SELECT stocks_id, c_date, expiration_date, side, IF(side = 'c', delta, -delta) AS size, avg(iv) AS iv
    FROM {option_legs}
    WHERE iv BETWEEN 0.01 AND 5 AND vega > 0 AND dte BETWEEN 1 AND 730 AND size > 0 AND size < 1
    GROUP BY ALL
), segments AS (
    SELECT *, lead(size) OVER smile AS next_size, lead(iv) OVER smile AS next_iv
    FROM points
    WINDOW smile AS (PARTITION BY stocks_id, c_date, expiration_date, side ORDER BY size)
), readings AS (
    SELECT *, CASE WHEN size = target THEN iv
                   WHEN size < target AND target < next_size
                   THEN iv + (next_iv - iv) * (target - size) / (next_size - size) END AS vol
    FROM segments, (VALUES (0.25), (0.5)) targets(target)
)
SELECT stocks_id, c_date, expiration_date,
       max(vol) FILTER (side = 'c' AND target = 0.25) AS call_25,
       max(vol) FILTER (side = 'p' AND target = 0.25) AS put_25,
       max(vol) FILTER (side = 'c' AND target = 0.5) AS call_50,
       max(vol) FILTER (side = 'p' AND target = 0.5) AS put_50,
       call_25 - put_25 AS risk_reversal,
       (call_25 + put_25 - call_50 - put_50) / 2 AS butterfly
FROM readings
GROUP BY stocks_id, c_date, expiration_date
