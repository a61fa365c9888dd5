-- Each curve's nearest pair at or below its own spot, and at or above it.
SELECT stocks_id, c_date, expiration_date,
       max(struct_pack(k, s, tau, iv := ivol_mid)) FILTER (k <= s) AS below,
       min(struct_pack(k, s, tau, iv := ivol_mid)) FILTER (k >= s) AS above,
       min(CASE k WHEN s THEN ivol_mid END) AS at_spot
FROM {option_pairs}
GROUP BY ALL
