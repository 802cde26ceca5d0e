SELECT row_number() OVER (ORDER BY category_name)::INTEGER AS position, category_name
FROM {{category_measures}}
