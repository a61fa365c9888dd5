-- The pairs near the money as weighted regression points.
SELECT stocks_id, c_date, expiration_date, k, ivol_mid,
       10 / sqrt(p.tau) * x AS x_scaled,
       ivol_mid - iv_atm AS y,
       coalesce(1 / (half_spread_norm ** 2 + 1e-6), 1) AS weight
FROM {option_pairs} p
JOIN {atm_vol} USING (stocks_id, c_date, expiration_date)
WHERE x BETWEEN -0.3 AND 0.3
