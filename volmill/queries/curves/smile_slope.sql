-- The weighted least-squares slope, from deviations about the weighted means.
WITH centred AS (
    SELECT *,
           x_scaled - sum(weight * x_scaled) OVER curve / sum(weight) OVER curve AS dx,
           y - sum(weight * y) OVER curve / sum(weight) OVER curve AS dy
    FROM {smile_points}
    WINDOW curve AS (PARTITION BY stocks_id, c_date, expiration_date)
)
SELECT stocks_id, c_date, expiration_date,
       CASE WHEN min(x_scaled) < max(x_scaled) THEN sum(weight * dx * dy) / sum(weight * dx * dx) END AS slope
FROM centred
GROUP BY ALL
