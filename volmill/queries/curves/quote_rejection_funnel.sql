-- The number of each underlying's quotes with each outcome.
WITH verdicts AS (
    SELECT stocks_id, c_date, expiration_date, k, coalesce(failed[1], 'paired') AS verdict
    FROM {candidate_pairs}
    WHERE call.copy_no = 1 AND put.copy_no = 1
), outcomes AS (
    SELECT stocks_id, defect AS outcome FROM {screened_quotes} WHERE defect IS NOT NULL
    UNION ALL
    SELECT stocks_id, CASE WHEN copy_no > 1 THEN 'repeat' ELSE coalesce(verdict, 'lone_leg') END
    FROM {leg_copies}
    NATURAL LEFT JOIN verdicts
)
SELECT stocks_id, outcome, count(*) AS n FROM outcomes GROUP BY ALL
