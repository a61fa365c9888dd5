-- Each object of each response that is a well-formed array of objects.
WITH arrays AS (
    SELECT response_id, symbol, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM quote_responses
    WHERE fetch_error IS NULL
)
SELECT response_id, CAST(generate_subscripts(items, 1) AS INT) AS item_no, symbol, unnest(items) AS item
FROM arrays
WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN items])
