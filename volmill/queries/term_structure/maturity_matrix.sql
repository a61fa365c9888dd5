-- The ladder with one column per rank.
SELECT stocks_id, c_date, front_expiry, ivs[1] AS iv_1, ivs[2] AS iv_2, ivs[3] AS iv_3, ivs[4] AS iv_4,
       ivs[5] AS iv_5, ivs[2] - ivs[1] AS term_spread
FROM (
    SELECT stocks_id, c_date, min(expiration_date) AS front_expiry, list(iv_atm ORDER BY maturity_rank) AS ivs
    FROM {front_maturities}
    GROUP BY ALL
)
