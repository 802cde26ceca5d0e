WITH RECURSIVE overlap AS {{category_overlap}}, steps(origin, target) AS (
    SELECT category_a, category_b FROM overlap WHERE 10 * shared_postings >= postings_a
    UNION ALL
    SELECT category_b, category_a FROM overlap WHERE 10 * shared_postings >= postings_b
), walks(from_category, to_category, step_count, next_category) AS (
    SELECT origin, target, 1, target FROM steps
    UNION
    SELECT from_category, target, step_count + 1, next_category
    FROM walks
    JOIN steps ON origin = to_category
    WHERE target <> from_category AND step_count < (SELECT count(*) FROM category)
)
SELECT *
FROM walks
QUALIFY row_number() OVER (
    PARTITION BY from_category, to_category ORDER BY step_count, next_category
) = 1
