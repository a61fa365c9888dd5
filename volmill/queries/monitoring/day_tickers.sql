-- The ticker of each underlying's first quote of a day.
SELECT stocks_id, c_date, upper(arg_min(symbol, ingest_seq)) AS ticker
FROM option_quotes
WHERE stocks_id IS NOT NULL AND c_date IS NOT NULL AND symbol IS NOT NULL
GROUP BY ALL
