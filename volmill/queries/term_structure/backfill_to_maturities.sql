-- The ladder, with slopes, of the backfilled quotes alone.
WITH option_quotes AS {backfilled_quotes}
SELECT c_date, stocks_id, maturity_rank, expiration_date, iv_atm, slope
FROM {front_maturities}
NATURAL LEFT JOIN {smile_slope}
