-- The headers of 2025 from all archived files, where a quote's position is its order of arrival.
WITH option_quotes AS MATERIALIZED (SELECT * FROM {placed_file_rows} WHERE year(c_date) = 2025)
SELECT * FROM {curve_headers}
