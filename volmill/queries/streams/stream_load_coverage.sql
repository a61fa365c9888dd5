-- Coverage since 2007, with the longest delay from trade date to delivery.
SELECT stocks_id, min(c_date) AS min_d, max(c_date) AS max_d, count(*) AS n,
       CAST(max(CAST(timezone('UTC', received_at) AS DATE) - c_date) AS INT) AS max_delay_days
FROM option_quotes
WHERE year(c_date) >= 2007
GROUP BY ALL
