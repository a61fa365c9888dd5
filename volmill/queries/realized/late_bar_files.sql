-- Once each date is finished from its first file by name, every other file of that date is late.
SELECT source_file, file_date, IF(file_date IS NULL, 'ERR', 'SKIP') AS status,
       file_date IS NOT NULL AND source_file > min(source_file) OVER (PARTITION BY file_date) AS is_late
FROM (SELECT DISTINCT source_file, file_date FROM {dated_bars})
