SELECT category_id, first(category_name ORDER BY source_order, category_order) AS category_name
FROM {{extract_categories}}
GROUP BY category_id
