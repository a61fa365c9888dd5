-- Each pair's rank by distance from spot, among the pairs on its side.
SELECT stocks_id, c_date, expiration_date, k, s, ivol_mid,
       CASE WHEN k <= s THEN CAST(count(*) FILTER (k <= s) OVER (curve ORDER BY s - k, -k) AS INT) END AS rn_below,
       CASE WHEN k >= s THEN CAST(count(*) FILTER (k >= s) OVER (curve ORDER BY k - s, k) AS INT) END AS rn_above
FROM {option_pairs}
WINDOW curve AS (PARTITION BY stocks_id, c_date, expiration_date)
