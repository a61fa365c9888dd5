-- What the first quarter's pull selects, copies included.
SELECT * EXCLUDE (ingestion_id, received_at)
FROM option_quotes
WHERE symbol IN (SELECT symbol FROM {load_universe} WHERE feed = 'options')
  AND c_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-27'
  AND dte BETWEEN 0 AND 30
  AND CASE call_put WHEN 'C' THEN delta WHEN 'P' THEN -delta END BETWEEN 0.2 AND 0.5
