-- At-the-money volatility: exact, else interpolated, else flat.
SELECT stocks_id, c_date, expiration_date,
       coalesce(below.s, above.s) AS s, coalesce(below.tau, above.tau) AS tau,
       below.k AS k_below, below.iv AS iv_below, above.k AS k_above, above.iv AS iv_above,
       coalesce(
           at_spot,
           below.iv + (above.iv - below.iv) * (below.s - below.k) / nullif(above.k - below.k, 0),
           below.iv,
           above.iv
       ) AS iv_atm
FROM {strike_brackets}
