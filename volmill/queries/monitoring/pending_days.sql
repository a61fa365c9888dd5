-- What to do with each landed bar file.
SELECT DISTINCT source_file, file_date,
       CASE WHEN file_date IS NULL THEN 'ERR'
            WHEN 'all_min' || file_date || '.parquet' IN (SELECT file_name FROM rv_outputs) THEN 'SKIP'
            ELSE 'OK' END AS status
FROM {dated_bars}
