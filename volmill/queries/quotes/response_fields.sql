-- Each object's first field of each lower-cased name, read as every type.
SELECT response_id, item_no, lower(key) AS name, json_type(item -> key) AS kind, item ->> key AS raw,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(raw AS BIGINT) END AS whole,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(raw AS DOUBLE) END AS number,
       CASE WHEN kind = 'VARCHAR' THEN raw END AS text,
       CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') THEN try_cast(text[:10] AS DATE) END AS day
FROM (SELECT *, unnest(json_keys(item)) AS key, generate_subscripts(json_keys(item), 1) AS place FROM {response_objects})
QUALIFY place = min(place) OVER (PARTITION BY response_id, item_no, lower(key))
