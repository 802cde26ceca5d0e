SELECT
    category_id,
    item.category_name,
    count(*) AS item_count,
    count(DISTINCT job_post_id) AS total_job_postings,
    min(source_order) AS first_source_order,
    max(source_order) AS last_source_order,
    item.category_name = kept.category_name AS is_kept
FROM {{extract_categories}} item
JOIN {{category_lookup}} kept USING (category_id)
GROUP BY category_id, item.category_name, kept.category_name
QUALIFY count(*) OVER (PARTITION BY category_id) > 1
