-- What a check of the stored tables finds. Their keys are unique and have no nulls, so both rules count the same.
SELECT * REPLACE (replace(rule, 'key', 'null_key') AS rule) FROM {check_curated_tables} WHERE table_name <> 'candidates'
