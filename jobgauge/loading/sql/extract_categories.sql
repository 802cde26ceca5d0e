-- A Python literal is rewritten as JSON token by token.
WITH cells AS (
    SELECT
        metadata_jobpostid AS job_post_id,
        source_order,
        regexp_replace(categories, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS cell
    FROM {{export_rows}}
    WHERE metadata_jobpostid IS NOT NULL
), rewritten AS (
    SELECT *, CASE WHEN json_valid(cell) THEN cell ELSE array_to_string(list_transform(
        regexp_extract_all(cell, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|\w+|.'),
        lambda token: CASE
            WHEN token = 'None' THEN 'null'
            WHEN token IN ('True', 'False') THEN lower(token)
            WHEN token LIKE '''%'''
                THEN '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"'
            ELSE token
        END
    ), '') END AS text
    FROM cells
), lists AS (
    SELECT *, json_extract(if(text LIKE '{%', '[' || text || ']', text), '$[*]') AS elements
    FROM rewritten
    WHERE json_valid(text)
), elements AS (
    SELECT *, unnest(elements) AS item, generate_subscripts(elements, 1) AS place
    FROM lists
), items AS (
    SELECT
        *,
        CASE
            WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(item ->> '$.id', '\s*[+-]?\d+\s*')
            THEN try_cast(trunc(try_cast(item ->> '$.id' AS DOUBLE)) AS INTEGER)::BIGINT
        END AS category_id,
        regexp_replace(item ->> '$.category', '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS category_name
    FROM elements
)
SELECT
    job_post_id,
    source_order,
    row_number() OVER (PARTITION BY source_order ORDER BY place)::INTEGER AS category_order,
    category_id,
    category_name
FROM items
WHERE category_id IS NOT NULL AND category_name IS NOT NULL
