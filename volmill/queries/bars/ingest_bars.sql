-- The bars of the delivery's date range.
SELECT * FROM {typed_bars} WHERE file_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-14'
