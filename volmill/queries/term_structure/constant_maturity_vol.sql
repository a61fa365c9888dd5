-- Total variance interpolated to fixed tenors.
WITH curves AS (
    SELECT *, expiration_date - c_date AS d, iv_atm ** 2 * d AS w, unnest([30, 60, 90, 180]) AS tenor_days
    FROM {atm_vol}
    WHERE iv_atm > 0 AND d > 0
), around AS (
    SELECT stocks_id, c_date, tenor_days,
           max(struct_pack(d, w, iv_atm)) FILTER (d <= tenor_days) AS near,
           min(struct_pack(d, w, iv_atm)) FILTER (d >= tenor_days) AS far
    FROM curves
    GROUP BY ALL
)
SELECT stocks_id, c_date, tenor_days,
       CASE WHEN near.d < far.d
            THEN sqrt((near.w + (far.w - near.w) * (tenor_days - near.d) / (far.d - near.d)) / tenor_days)
            ELSE coalesce(near.iv_atm, far.iv_atm) END AS iv,
       near IS NOT NULL AND far IS NOT NULL AS bracketed
FROM around
