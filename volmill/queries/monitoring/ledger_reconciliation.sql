-- Claimed against landed rows per load.
SELECT coalesce(id, q.ingestion_id) AS ingestion_id, nrows AS ledger_rows, count(ingest_seq) AS landed_rows,
       CASE WHEN id IS NULL THEN 'unrecorded'
            WHEN landed_rows = coalesce(nrows, 0) THEN 'match'
            WHEN landed_rows < coalesce(nrows, 0) THEN 'missing_rows'
            ELSE 'extra_rows' END AS finding
FROM ingestions
FULL JOIN option_quotes q ON q.ingestion_id = id
GROUP BY id, q.ingestion_id, nrows
