-- The category items of the updates beside their typed rows, under the stored name if there is one.
SELECT
    typed.*, category_id, category_order,
    coalesce(category.category_name, item.category_name) AS category_name
FROM {{typed_rows export_rows=update_rows}} typed
JOIN {{extract_categories export_rows=update_rows}} item USING (source_order)
LEFT JOIN category USING (category_id)
