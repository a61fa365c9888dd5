-- One straddle per underlying and day with a spread, in quintiles of that spread.
WITH straddles AS (
    SELECT DISTINCT ON (stocks_id, c_date) stocks_id, c_date, expiration_date, k
    FROM {option_pairs}
    ORDER BY abs(expiration_date - c_date - 30), expiration_date, abs(k - s), k
), gains AS (
    SELECT stocks_id, c_date, expiration_date, k, sum(pnl) / sum(mid) AS gain
    FROM {delta_hedged_pnl}
    GROUP BY ALL
    HAVING count(*) = 2
), positions AS (
    SELECT c_date, spread, gain,
           5 * (row_number() OVER (PARTITION BY c_date ORDER BY spread, stocks_id) - 1)
               // count(*) OVER (PARTITION BY c_date) + 1 AS fifth
    FROM {implied_realized_spread}
    JOIN straddles USING (stocks_id, c_date)
    LEFT JOIN gains USING (stocks_id, c_date, expiration_date, k)
    WHERE spread IS NOT NULL
)
SELECT c_date, CAST(fifth AS INT) AS quintile, count(*) AS n_positions, avg(spread) AS mean_spread,
       count(gain) AS n_priced, avg(gain) AS mean_return,
       sum(coalesce(avg(gain), 0)) OVER (PARTITION BY fifth ORDER BY c_date) AS cum_return
FROM positions
GROUP BY c_date, fifth
