-- Landed bars with the date in their file's name.
SELECT *, try_cast(regexp_extract(source_file, '\d{4}-\d\d-\d\d') AS DATE) AS file_date FROM main.minute_bars
