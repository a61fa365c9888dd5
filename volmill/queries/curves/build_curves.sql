-- Storing the tables in between changes no header.
SELECT * FROM {curve_headers}
