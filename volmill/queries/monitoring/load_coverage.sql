-- Dates and quotes per underlying since 2007.
SELECT stocks_id, min(c_date) AS min_d, max(c_date) AS max_d, count(*) AS n
FROM option_quotes
WHERE year(c_date) >= 2007
GROUP BY ALL
