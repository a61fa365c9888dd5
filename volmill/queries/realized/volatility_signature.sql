-- Mean annualized volatility per symbol, definition and interval.
WITH means AS (
    SELECT symbol, profile, k, count(*) AS n_days, avg(sigma_annualized) AS mean_sigma
    FROM {realized_vol_all_profiles}
    WHERE sigma_annualized IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.mean_sigma / nullif(base.mean_sigma, 0) AS ratio_to_k30
FROM means m
LEFT JOIN (SELECT * FROM means WHERE k = 30) base USING (symbol, profile)
