-- Every header at strikes from 80% to 120% of spot.
SELECT stocks_id, c_date, expiration_date, strike_pct,
       s * strike_pct / 100 AS k,
       iv_atm + slope * 10 / sqrt(tau) * ln(strike_pct / 100) AS iv
FROM (SELECT *, CAST(unnest(generate_series(80, 120, 5)) AS INT) AS strike_pct FROM {curve_headers})
