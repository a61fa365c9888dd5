-- Headers with whether the median spread of their pairs is tight.
SELECT stocks_id, c_date, expiration_date, tau, s, iv_atm, slope, coalesce(spread <= 0.05, false) AS is_tight
FROM {curve_headers}
NATURAL JOIN (
    SELECT stocks_id, c_date, expiration_date, median(half_spread_norm) AS spread FROM {option_pairs} GROUP BY ALL
)
