-- Each curve's four numbers.
SELECT * EXCLUDE (k_below, iv_below, k_above, iv_above) FROM {atm_vol} NATURAL LEFT JOIN {smile_slope}
