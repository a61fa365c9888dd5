-- The archived rows with their place in their file, their order of arrival, and the symbol that the file's name gives.
WITH named AS (
    SELECT file_id, coalesce(symbol, 'ALL') AS filed_as,
           list_contains([lower(own.name) FOR own IN file_columns], 'symbol') AS has_column
    FROM quote_files
), typed AS (
    WITH quote_files AS (SELECT * REPLACE (CAST(NULL AS VARCHAR) AS symbol) FROM main.quote_files)
    SELECT * FROM {read_drifting_quotes}
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_id) AS row_no,
       CASE WHEN filed_as = 'ALL' AND has_column THEN symbol ELSE filed_as END AS symbol,
       typed.* EXCLUDE (row_id, file_id, symbol),
       row_number() OVER (ORDER BY file_id, row_id) AS ingest_seq
FROM typed
JOIN named USING (file_id)
