-- The strip of each strike's cheaper leg, weighted by its width over its strike squared.
WITH points AS (
    SELECT *, least(call.bid + call.ask, put.bid + put.ask) / 2 AS price,
           (max(k) OVER near - min(k) OVER near) / (count(*) OVER near - 1) AS width
    FROM {candidate_pairs}
    WHERE call.copy_no = 1 AND put.copy_no = 1 AND failed = [] AND expiration_date > c_date
      AND 0 < call.bid AND call.bid <= call.ask AND 0 < put.bid AND put.bid <= put.ask
    WINDOW near AS (PARTITION BY stocks_id, c_date, expiration_date ORDER BY k ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
), swaps AS (
    SELECT stocks_id, c_date, expiration_date, count(*) AS n_points, min(k) AS k_min, max(k) AS k_max,
           (expiration_date - c_date) / 365 AS years,
           2 * exp(0.04 * years) / years * sum(width * price / k ** 2) AS swap_var
    FROM points
    GROUP BY stocks_id, c_date, expiration_date
    HAVING count(*) >= 2
)
SELECT stocks_id, c_date, expiration_date, n_points, k_min, k_max, swap_var, sqrt(swap_var) AS swap_vol, iv_atm
FROM swaps
NATURAL JOIN {atm_vol}
