-- Key and gate breaches per table.
WITH pair_rows AS (
    SELECT 'candidates' AS table_name, stocks_id, c_date, expiration_date, k, failed FROM {candidate_pairs}
    UNION ALL
    SELECT 'pairs', stocks_id, c_date, expiration_date, k, [] FROM {option_pairs}
), all_rows AS (
    SELECT * FROM pair_rows
    UNION ALL SELECT 'atm', stocks_id, c_date, expiration_date, 0, [] FROM {atm_vol}
    UNION ALL SELECT 'smile_slope', stocks_id, c_date, expiration_date, 0, [] FROM {smile_slope}
    UNION ALL SELECT 'curve_headers', stocks_id, c_date, expiration_date, 0, [] FROM {curve_headers}
), rules AS (
    SELECT table_name, unnest(['key', 'vega', 'ivol_mid', 'moneyness', 'dte']) AS rule
    FROM unnest(['candidates', 'pairs']) AS names (table_name)
    UNION ALL
    SELECT unnest(['atm', 'smile_slope', 'curve_headers']), 'key'
)
SELECT table_name, rule, count(k) AS n_rows,
       CASE rule WHEN 'key' THEN count(k) - count(DISTINCT (stocks_id, c_date, expiration_date, k)) FILTER (k = k)
                 ELSE count(*) FILTER (list_contains(failed, rule)) END AS n_breaches
FROM rules
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name, rule
