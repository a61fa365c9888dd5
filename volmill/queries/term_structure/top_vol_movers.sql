-- Each day's ten largest changes since a day at most a week before.
WITH days AS {monthly_implied_vol}, moves AS (
    SELECT d.c_date, d.stocks_id, d.iv, p.iv AS prev_iv, d.iv - p.iv AS iv_change
    FROM days d
    ASOF JOIN days p ON d.stocks_id = p.stocks_id AND d.c_date > p.c_date
    WHERE d.c_date - p.c_date <= 7
)
SELECT c_date,
       CAST(rank() OVER (PARTITION BY c_date ORDER BY round(abs(iv_change), 9) DESC, stocks_id) AS INT) AS mover_rank,
       stocks_id, iv, prev_iv, iv_change
FROM moves
QUALIFY mover_rank <= 10
