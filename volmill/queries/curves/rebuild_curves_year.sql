-- The year 2025 from all quotes, and the other years from the quotes of the first build.
SELECT * FROM {curve_headers} WHERE year(c_date) = 2025
UNION ALL (
    WITH option_quotes AS (SELECT * FROM main.option_quotes WHERE received_at < TIMESTAMPTZ '2025-02-15 00:00:00+00')
    SELECT * FROM {curve_headers} WHERE year(c_date) <> 2025
)
