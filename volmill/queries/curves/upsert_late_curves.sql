-- The headers of all quotes, and how each relates to the first build.
WITH first_build AS (
    WITH option_quotes AS (SELECT * FROM main.option_quotes WHERE received_at < TIMESTAMPTZ '2025-03-01 00:00:00+00')
    SELECT stocks_id, c_date, expiration_date, true AS existed FROM {atm_vol}
), late AS (
    SELECT DISTINCT stocks_id, c_date, expiration_date, true AS touched
    FROM option_quotes
    WHERE received_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
)
SELECT h.*, CASE WHEN existed IS NULL THEN 'inserted' WHEN touched THEN 'refreshed' ELSE 'kept' END AS action
FROM {curve_headers} h
NATURAL LEFT JOIN first_build
NATURAL LEFT JOIN late
