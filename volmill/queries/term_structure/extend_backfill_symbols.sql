-- The ladder of all listed symbols, beside that of the symbols before M.
WITH first_ladder AS (
    WITH option_quotes AS (SELECT * FROM {backfilled_quotes} WHERE symbol < 'M')
    SELECT c_date, stocks_id, maturity_rank, iv_atm AS iv_atm_before FROM {front_maturities}
)
SELECT *
FROM {backfill_to_maturities}
NATURAL JOIN (SELECT stocks_id, c_date, expiration_date, count(*) AS n_quotes FROM {backfilled_quotes} GROUP BY ALL)
NATURAL LEFT JOIN first_ladder
