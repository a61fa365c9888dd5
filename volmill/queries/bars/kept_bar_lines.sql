-- The sound lines of listed tickers in usable files, as maps from header names to parsed cells.
WITH cut AS (
    SELECT trade_date AS file_date, string_split(header_line, ',') AS names, string_split(line_text, ',') AS cells
    FROM {trading_days}
    JOIN bar_files ON object_key = strftime(trade_date, '%Y/%m/%Y-%m-%d.csv.gz') AND read_error IS NULL
    JOIN bar_file_lines USING (object_key)
), sound AS MATERIALIZED (
    SELECT *, upper(cells[list_position(names, 'ticker')]) AS ticker FROM cut WHERE len(cells) = len(names)
)
SELECT file_date, ticker,
       map(names, [try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT) FOR cell IN cells]) AS whole,
       map(names, [
           try_cast(regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?$') AS DOUBLE) FOR cell IN cells
       ]) AS number
FROM sound
WHERE ticker IN (SELECT symbol FROM {load_universe} WHERE feed = 'bars')
