-- One row per delivered field of both feeds, counted by day and name.
WITH arrays AS (
    SELECT response_id, chunk_start, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM quote_responses
    WHERE fetch_error IS NULL
), objects AS (
    SELECT row_number() OVER () AS row_no, *, count(*) OVER (PARTITION BY feed_date) AS n_rows
    FROM (
        SELECT chunk_start AS feed_date, unnest(items) AS item
        FROM arrays
        WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN items])
    )
), cut AS (
    SELECT line_id, trade_date AS feed_date, string_split(header_line, ',') AS names, string_split(line_text, ',') AS cells
    FROM {trading_days}
    JOIN bar_files ON object_key = strftime(trade_date, '%Y/%m/%Y-%m-%d.csv.gz') AND read_error IS NULL
    JOIN bar_file_lines USING (object_key)
    WHERE trade_date BETWEEN '2025-02-10' AND '2025-03-14'
), sound AS MATERIALIZED (
    SELECT *, upper(cells[list_position(names, 'ticker')]) AS ticker FROM cut WHERE len(cells) = len(names)
), lines AS (
    SELECT *, count(*) OVER (PARTITION BY feed_date) AS n_rows
    FROM sound
    WHERE ticker IN (SELECT symbol FROM {load_universe} WHERE feed = 'bars')
), fields AS (
    SELECT 'options' AS feed, feed_date, n_rows, row_no, place, lower(key) AS column_name, item ->> key AS text,
           CASE WHEN json_type(item -> key) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT *, unnest(json_keys(item)) AS key, generate_subscripts(json_keys(item), 1) AS place FROM objects)
    UNION ALL
    SELECT 'bars', feed_date, n_rows, line_id, place, lower(names[place]), nullif(cells[place], ''),
           try_cast(regexp_extract(cells[place], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM lines)
)
SELECT feed, feed_date, column_name, n_rows, count(text) AS n_values,
       count(*) FILTER (isfinite(number)) AS n_numbers,
       min(number) FILTER (isfinite(number)) AS min_number,
       max(number) FILTER (isfinite(number)) AS max_number
FROM (SELECT * FROM fields QUALIFY place = min(place) OVER (PARTITION BY feed, row_no, column_name))
GROUP BY ALL
HAVING count(text) > 0
