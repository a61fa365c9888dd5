-- Each sound leg beside the same option's on the next session.
WITH sessions AS (
    SELECT trade_date AS c_date, lead(trade_date) OVER (ORDER BY trade_date) AS next_date FROM {trading_days}
), legs AS (
    SELECT *, (bid + ask) / 2 AS mid
    FROM {option_legs}
    NATURAL JOIN sessions
    WHERE 0 < bid AND bid <= ask AND k > 0 AND s > 0 AND iv BETWEEN 0.01 AND 5
      AND IF(side = 'c', delta, -delta) BETWEEN 0 AND 1
)
SELECT stocks_id, held.c_date, expiration_date, k, side, held.next_date, held.mid, sold.mid AS next_mid,
       sold.mid - held.mid - held.delta * (sold.s - held.s) AS pnl,
       100 * held.vega * (sold.iv - held.iv) AS vega_pnl,
       pnl - vega_pnl AS other_pnl
FROM legs AS held
JOIN legs AS sold USING (stocks_id, expiration_date, k, side)
WHERE sold.c_date = held.next_date
