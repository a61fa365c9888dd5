-- The requests all of whose answers were unusable.
WITH judged AS (
    SELECT *,
           CASE WHEN fetch_error IS NOT NULL THEN 'fetch_error: ' || fetch_error
                WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
                WHEN NOT json_valid(body) THEN 'malformed_json'
                WHEN json_type(body) <> 'ARRAY' OR NOT list_has_all(['OBJECT'], json_type(body, '$[*]'))
                THEN 'not_an_array_of_objects' END AS reason
    FROM quote_responses
)
SELECT symbol, side, chunk_start, chunk_end, count(*) AS n_attempts, arg_max(reason, response_id) AS last_reason
FROM judged
GROUP BY ALL
HAVING bool_and(reason IS NOT NULL)
