-- One typed row per object of each response that is a well-formed array of objects.
SELECT response_id, item_no, symbol,
       max(whole) FILTER (name = 'stocks_id') AS stocks_id,
       max(day) FILTER (name = 'c_date') AS c_date,
       max(day) FILTER (name = 'expiration_date') AS expiration_date,
       max(text) FILTER (name = 'option_symbol') AS option_symbol,
       max(number) FILTER (name = 'price_strike') AS price_strike,
       max(text) FILTER (name = 'call_put') AS call_put,
       max(number) FILTER (name = 'iv') AS iv,
       max(number) FILTER (name = 'delta') AS delta,
       max(number) FILTER (name = 'vega') AS vega,
       max(number) FILTER (name = 'bid') AS bid,
       max(number) FILTER (name = 'ask') AS ask,
       max(number) FILTER (name = 'underlying_price') AS underlying_price,
       max(whole) FILTER (name = 'dte') AS dte
FROM {response_objects}
LEFT JOIN {response_fields} USING (response_id, item_no)
GROUP BY response_id, item_no, symbol
