-- At-the-money volatility of the curves with a strike on each side of spot.
SELECT stocks_id, c_date, expiration_date, below.s, below.tau,
       CASE WHEN above.k = below.k THEN below.iv
            ELSE (below.iv * (above.k - below.s) + above.iv * (below.s - below.k)) / (above.k - below.k)
       END AS iv_atm
FROM {strike_brackets}
WHERE above.k >= below.k
