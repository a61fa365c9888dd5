-- What each archived file holds, and which of the curve build's columns it lacks.
SELECT file_id, count(row_id) AS n_rows, count(row_id) - count(c_date) AS n_undated,
       min(c_date) AS min_d, max(c_date) AS max_d, count(DISTINCT stocks_id) AS n_underlyings,
       coalesce(array_to_string([
           needed FOR needed IN [
               'ask', 'bid', 'c_date', 'call_put', 'delta', 'dte', 'expiration_date', 'iv', 'price_strike', 'stocks_id',
               'underlying_price', 'vega'
           ] IF list_contains(names, needed) IS NOT TRUE
       ], ','), '') AS missing_columns
FROM (SELECT file_id, [lower(own.name) FOR own IN file_columns] AS names FROM quote_files)
LEFT JOIN {read_drifting_quotes} USING (file_id)
GROUP BY file_id, names
