-- The line of call less put prices over strikes.
WITH points AS (
    SELECT *, (call.bid + call.ask) / 2 - (put.bid + put.ask) / 2 AS y
    FROM {candidate_pairs}
    WHERE call.copy_no = 1 AND put.copy_no = 1 AND failed = []
      AND 0 < call.bid AND call.bid <= call.ask AND 0 < put.bid AND put.bid <= put.ask
)
SELECT stocks_id, c_date, expiration_date, count(*) AS n_points,
       -regr_slope(y, k) AS discount,
       CASE WHEN discount > 1e-6 THEN regr_intercept(y, k) / discount END AS forward
FROM points
GROUP BY stocks_id, c_date, expiration_date
HAVING count(*) >= 2
