-- The quotes without a defect, numbered by arrival within their curve, strike and side.
SELECT *, row_number() OVER (PARTITION BY stocks_id, c_date, expiration_date, k, side ORDER BY ingest_seq) AS copy_no
FROM {screened_quotes}
WHERE defect IS NULL
