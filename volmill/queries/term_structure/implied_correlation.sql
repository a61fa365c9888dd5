-- The correlation at which an equally weighted basket of all other underlyings has the index's volatility.
WITH tenors AS MATERIALIZED {constant_maturity_vol}
SELECT c_date, tenor_days, count(*) AS n_members, avg(member.iv) AS member_iv, basket.iv AS index_iv,
       (count(*) ** 2 * basket.iv ** 2 - sum(member.iv ** 2)) / (sum(member.iv) ** 2 - sum(member.iv ** 2))
           AS implied_corr
FROM tenors AS basket
JOIN tenors AS member USING (c_date, tenor_days)
WHERE basket.stocks_id = 77 AND member.stocks_id <> 77
GROUP BY c_date, tenor_days, basket.iv
HAVING count(*) >= 2
