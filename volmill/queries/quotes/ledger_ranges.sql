-- The ledger rows with a well-formed date range.
SELECT *, try_cast(start_date AS DATE) AS first_day, try_cast(end_date AS DATE) AS last_day
FROM ingestions
WHERE regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND regexp_full_match(end_date, '\d{4}-\d\d-\d\d')
  AND first_day <= last_day
