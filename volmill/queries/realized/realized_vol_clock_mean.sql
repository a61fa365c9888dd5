-- The mean form from 09:30 to 16:00.
WITH session AS (SELECT TIME '09:30' AS opens, TIME '16:00' AS ends)
SELECT * FROM {mean_squared_returns}
