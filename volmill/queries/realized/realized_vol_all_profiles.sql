-- The four definitions side by side.
SELECT 'anchored_mean' AS profile, * FROM {realized_vol_anchored_mean}
UNION ALL SELECT 'clock_sum_gated', * FROM {realized_vol_clock_sum_gated}
UNION ALL SELECT 'clock_mean', * FROM {realized_vol_clock_mean}
UNION ALL SELECT 'overnight_sum', * FROM {realized_vol_overnight_sum}
