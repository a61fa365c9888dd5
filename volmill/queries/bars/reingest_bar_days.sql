-- The earlier bars of the days that were not delivered again, and the new bars of those that were.
WITH stored AS (
    SELECT file_date, ticker, volume, false AS replaced
    FROM {dated_bars}
    ANTI JOIN (SELECT file_date FROM {bar_day_status} WHERE status IN ('OK', 'EMPTY')) USING (file_date)
    UNION ALL
    SELECT file_date, ticker, volume, true FROM {ingest_bars}
)
SELECT file_date, upper(ticker) AS ticker, count(*) AS n_rows, CAST(sum(volume) AS BIGINT) AS total_volume, replaced
FROM stored
GROUP BY ALL
