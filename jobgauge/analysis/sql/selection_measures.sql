-- The measures per saved selection and category, beside the selection's settings.
SELECT *
FROM {{category_measures category_pairs=selected_pairs}}
JOIN filter_selections ON scope = selection_id
