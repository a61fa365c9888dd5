-- The requests of the first quarter's pull, and the quotes that each selects.
WITH chunks (chunk_start, chunk_end) AS (
    VALUES (DATE '2025-01-01', DATE '2025-01-31'),
           (DATE '2025-02-01', DATE '2025-03-03'),
           (DATE '2025-03-04', DATE '2025-03-27')
), sides (side, dte_from, dte_to, delta_from, delta_to) AS (
    VALUES ('C', 0, 30, 0.2e0, 0.5e0), ('P', 0, 30, -0.5e0, -0.2e0)
), requests AS (
    SELECT symbol, chunks.*, sides.* FROM {load_universe}, chunks, sides WHERE feed = 'options'
)
SELECT r.*, count(q.ingest_seq) AS n_quotes
FROM requests r
LEFT JOIN option_quotes q
  ON q.symbol = r.symbol AND q.call_put = r.side AND q.c_date BETWEEN chunk_start AND chunk_end
 AND q.dte BETWEEN dte_from AND dte_to AND q.delta BETWEEN delta_from AND delta_to
GROUP BY ALL
