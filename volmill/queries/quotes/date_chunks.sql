-- Every ledger range in chunks of 31 days.
SELECT id,
       CAST(skipped // 31 + 1 AS INT) AS chunk_no,
       first_day + CAST(skipped AS INT) AS chunk_start,
       least(chunk_start + 30, last_day) AS chunk_end
FROM (SELECT *, unnest(generate_series(0, last_day - first_day, 31)) AS skipped FROM {ledger_ranges})
