-- Every call copy with every put copy of its strike, with the pair's measures and the gates that it fails.
WITH copies AS {leg_copies}, measured AS (
    SELECT c_date, stocks_id, expiration_date, k,
           (c.spot + p.spot) / 2 AS s,
           (c.dte + p.dte) / 2 AS dte,
           (c.dte + p.dte) / 2 / 365 AS tau,
           CASE WHEN c.delta > 1 THEN 1 WHEN c.delta > 0 THEN c.delta ELSE 0 END AS delta_c01,
           c.iv AS iv_c, p.iv AS iv_p, c.vega AS vega_c, p.vega AS vega_p,
           list_min([c.ask - c.bid, p.ask - p.bid]) AS width_lo,
           c.iv * (1 - delta_c01) + p.iv * delta_c01 AS ivol_mid,
           CASE WHEN width_lo > 0 THEN width_lo / nullif(c.vega + p.vega, 0) END AS half_spread_norm,
           CASE WHEN k > 0 AND s > 0 THEN ln(k / s) END AS x,
           c AS call, p AS put
    FROM copies c
    JOIN copies p USING (stocks_id, c_date, expiration_date, k)
    WHERE c.side = 'c' AND p.side = 'p'
)
SELECT *, list_filter([
    CASE WHEN vega_c > 0 AND vega_p > 0 THEN NULL ELSE 'vega' END,
    CASE WHEN ivol_mid >= 0.01 AND ivol_mid <= 5 THEN NULL ELSE 'ivol_mid' END,
    CASE WHEN x > -1 AND x < 1 THEN NULL ELSE 'moneyness' END,
    CASE WHEN dte >= 1 AND dte <= 730 THEN NULL ELSE 'dte' END
], lambda gate: gate IS NOT NULL) AS failed
FROM measured
