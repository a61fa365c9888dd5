-- Adding the days one run after another changes no result.
SELECT * FROM {realized_vol_overnight_sum}
