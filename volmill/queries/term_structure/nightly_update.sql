-- Three snapshots, each computed afresh.
(WITH night AS (SELECT DATE '2025-02-28' AS run_date) SELECT * FROM {signal_snapshot})
UNION ALL
(WITH night AS (SELECT DATE '2025-03-03' AS run_date) SELECT * FROM {signal_snapshot})
UNION ALL
(WITH night AS (SELECT DATE '2025-03-31' AS run_date) SELECT * FROM {signal_snapshot})
