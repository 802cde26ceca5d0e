-- Every non-null export cell, read in each of the four ways.
WITH cells AS (
    UNPIVOT (SELECT source_order, COLUMNS(lambda c: c NOT IN ('source_order', 'exported_at'))
             FROM {{export_rows}})
    ON COLUMNS(* EXCLUDE (source_order)) INTO NAME column_name VALUE cell
), parts AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(trim(cell), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN trim(cell) END AS number,
        regexp_extract(trim(cell), '^(\d{4})[-/](\d\d?)[-/](\d\d?)(?:$|[ T]\d)', ['y', 'm', 'd'])
            AS ymd,
        regexp_extract(trim(cell), '^(\d\d?)/(\d\d?)/(\d{4})$', ['d', 'm', 'y']) AS dmy
    FROM cells
)
SELECT
    source_order,
    column_name,
    cell,
    nullif(regexp_replace(cell, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS label,
    try_cast(try_cast(number AS DECIMAL(18, 0)) AS INTEGER) AS whole,
    try_cast(number AS DECIMAL(12, 2)) AS amount,
    coalesce(
        try_cast(concat_ws('-', ymd.y, ymd.m, ymd.d) AS DATE),
        try_cast(concat_ws('-', dmy.y, dmy.m, dmy.d) AS DATE)
    ) AS day
FROM parts
