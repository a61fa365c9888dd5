-- Each symbol's first copies, within the delta band if it can be checked, with the fields beyond the quote columns.
WITH others AS (
    SELECT response_id, item_no, bool_or(name = 'delta') AS has_delta, bool_or(name = 'call_put') AS has_side,
           string_agg(name, ',' ORDER BY name) FILTER (raw IS NOT NULL AND name NOT IN (
               'symbol', 'stocks_id', 'c_date', 'expiration_date', 'option_symbol', 'price_strike', 'call_put', 'iv',
               'delta', 'vega', 'bid', 'ask', 'underlying_price', 'dte'
           )) AS names,
           max(whole) FILTER (name = 'open_interest') AS open_interest,
           max(text) FILTER (name = 'remark') AS remark
    FROM {response_fields}
    GROUP BY response_id, item_no
)
SELECT objects.*, coalesce(names, '') AS extra_columns, open_interest, remark
FROM {land_quote_responses} AS objects
LEFT JOIN others USING (response_id, item_no)
WINDOW pulled AS (PARTITION BY symbol),
       copies AS (
           PARTITION BY symbol, c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put
           ORDER BY response_id, item_no
       )
QUALIFY row_number() OVER copies = 1 AND (
    (bool_or(has_delta) OVER pulled AND bool_or(has_side) OVER pulled) IS NOT TRUE
    OR CASE call_put WHEN 'C' THEN delta WHEN 'P' THEN -delta END BETWEEN 0.2 AND 0.8
)
