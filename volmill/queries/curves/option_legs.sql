-- The first copy of every usable leg.
SELECT stocks_id, c_date, expiration_date, k, side, ingest_seq, iv, delta, vega, bid, ask,
       spot AS s, CAST(dte AS DOUBLE) AS dte
FROM {leg_copies}
WHERE copy_no = 1
