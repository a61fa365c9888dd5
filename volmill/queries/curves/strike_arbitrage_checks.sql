-- Bids above what the neighbouring strikes' asks allow.
WITH flanked AS (
    SELECT *, lag(struct_pack(k, ask)) OVER chain AS lower, lead(struct_pack(k, ask)) OVER chain AS higher
    FROM {leg_copies}
    WHERE copy_no = 1 AND 0 <= bid AND bid <= ask AND ask > 0
    WINDOW chain AS (PARTITION BY stocks_id, c_date, expiration_date, side ORDER BY k)
), tests AS (
    SELECT *, 'vertical' AS kind, bid - CASE side WHEN 'c' THEN lower.ask ELSE higher.ask END AS excess FROM flanked
    UNION ALL
    SELECT *, 'butterfly', bid - (lower.ask * (higher.k - k) + higher.ask * (k - lower.k)) / (higher.k - lower.k)
    FROM flanked
)
SELECT stocks_id, c_date, expiration_date, side, k, kind, excess FROM tests WHERE excess > 1e-6
