-- Forward volatility between neighbouring expiries.
WITH curves AS (SELECT *, iv_atm * iv_atm * tau AS w FROM {atm_vol})
SELECT near.stocks_id, near.c_date, near.expiration_date AS near_expiry, far.expiration_date AS far_expiry,
       CASE WHEN far.tau > near.tau AND far.w > near.w + 1e-12
            THEN sqrt((far.w - near.w) / (far.tau - near.tau)) END AS forward_vol,
       far.w < near.w - 1e-12 AS calendar_arbitrage
FROM curves near
ASOF JOIN curves far
  ON near.stocks_id = far.stocks_id AND near.c_date = far.c_date AND near.expiration_date < far.expiration_date
