-- Closes and returns on buckets anchored at 09:29.
WITH session AS (SELECT TIME '09:29' AS opens, TIME '15:59' AS ends)
SELECT * EXCLUDE (r_any) FROM {session_buckets}
