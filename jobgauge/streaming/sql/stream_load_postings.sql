SELECT typed.*, coalesce(items, 0)::INTEGER AS category_count
FROM {{typed_rows}} typed
LEFT JOIN (
    SELECT source_order, count(*) AS items FROM {{extract_categories}} GROUP BY ALL
) USING (source_order)
