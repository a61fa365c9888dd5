-- The sum form, for days whose returns cover 330 minutes.
WITH session AS (SELECT TIME '09:30' AS opens, TIME '16:00:59.999' AS ends)
SELECT * REPLACE (rv * n_ret AS rv, sqrt(rv * n_ret) AS sigma_daily, sqrt(rv * n_ret * 252) AS sigma_annualized)
FROM {mean_squared_returns}
WHERE n_ret * k >= 330
