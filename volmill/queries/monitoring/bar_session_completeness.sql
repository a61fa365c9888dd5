-- The minutes of each symbol's session that have a bar.
WITH days AS (
    SELECT symbol, trade_date, count(*) AS n_bars,
           list_sort(list(DISTINCT CAST(date_diff('minute', trade_date + TIME '09:29', ts_ny) AS INT))) AS minutes
    FROM {normalize_bars}
    WHERE CAST(ts_ny AS TIME) BETWEEN TIME '09:29' AND TIME '15:59'
    GROUP BY ALL
)
SELECT symbol, trade_date, n_bars, CAST(len(minutes) AS INT) AS n_minutes,
       minutes[1] AS first_minute, minutes[-1] AS last_minute,
       list_max([fenced[i + 1] - fenced[i] - 1 FOR i IN range(1, len(fenced))]) AS longest_gap
FROM (SELECT *, [-1] || minutes || [391] AS fenced FROM days)
