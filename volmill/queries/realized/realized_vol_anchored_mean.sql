-- The mean form from 09:29 to 15:59.
WITH session AS (SELECT TIME '09:29' AS opens, TIME '15:59' AS ends)
SELECT * FROM {mean_squared_returns}
