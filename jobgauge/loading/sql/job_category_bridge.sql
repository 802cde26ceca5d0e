SELECT
    job_post_id,
    category_id,
    first(category_order ORDER BY source_order, category_order) AS category_order
FROM {{extract_categories}}
GROUP BY job_post_id, category_id
