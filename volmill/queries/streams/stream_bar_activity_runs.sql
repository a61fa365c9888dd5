-- The stream ends with the batch result.
SELECT * FROM {bar_activity_runs}
