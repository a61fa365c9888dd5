-- The candidates that are made of first copies and fail no gate.
SELECT * EXCLUDE (call, put, failed) FROM {candidate_pairs} WHERE call.copy_no = 1 AND put.copy_no = 1 AND failed = []
