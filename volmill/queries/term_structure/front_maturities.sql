-- The five nearest expiries of each underlying and day.
SELECT c_date, stocks_id, iv_atm, expiration_date,
       CAST(rank() OVER (PARTITION BY stocks_id, c_date ORDER BY expiration_date) AS INT) AS maturity_rank
FROM {atm_vol}
QUALIFY maturity_rank <= 5
