-- What the backfill lands per year and listed symbol.
WITH expected AS (
    SELECT CAST(unnest(generate_series(2006, 2025)) AS INT) AS year, symbol
    FROM {load_universe}
    WHERE feed = 'options'
)
SELECT e.year, e.symbol,
       CASE WHEN count(ingest_seq) > 0 THEN 'OK' ELSE 'SKIP' END AS status,
       count(ingest_seq) AS n_rows, min(c_date) AS min_d, max(c_date) AS max_d
FROM expected e
LEFT JOIN {backfilled_quotes} q ON q.symbol = e.symbol AND year(q.c_date) = e.year
GROUP BY e.year, e.symbol
