SELECT selection_id, report, position, category_name, value
FROM {{top_lists category_pairs=selected_pairs}}
JOIN filter_selections ON scope = selection_id
WHERE position <= top_n
