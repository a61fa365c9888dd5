-- Observed less reconstructed volatility near the money.
WITH errors AS (
    SELECT *, ivol_mid - (iv_atm + slope * 10 / sqrt(tau) * ln(k / s)) AS error
    FROM {curve_headers} NATURAL JOIN {smile_points}
    WHERE slope IS NOT NULL
)
SELECT stocks_id, c_date, expiration_date, count(*) AS n_points,
       avg(error) AS mean_error, sqrt(avg(error ** 2)) AS rmse, max(abs(error)) AS max_abs_error
FROM errors
GROUP BY ALL
