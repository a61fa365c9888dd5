-- Every quote with NaN and infinities as null, and the first reason why it cannot be a leg.
WITH cleaned AS (
    SELECT ingest_seq, stocks_id, c_date, expiration_date, lower(call_put) AS side, dte,
           CASE WHEN isfinite(price_strike) THEN price_strike END AS k,
           CASE WHEN isfinite(underlying_price) THEN underlying_price END AS spot,
           CASE WHEN isfinite(COLUMNS('^(iv|delta|vega|bid|ask)$')) THEN COLUMNS('^(iv|delta|vega|bid|ask)$') END
    FROM option_quotes
)
SELECT *,
       CASE WHEN iv IS NULL OR vega IS NULL OR dte IS NULL THEN 'incomplete'
            WHEN stocks_id IS NULL OR c_date IS NULL OR expiration_date IS NULL OR k IS NULL THEN 'null_key'
            WHEN side IS NULL OR side NOT IN ('c', 'p') THEN 'bad_side' END AS defect
FROM cleaned
