SELECT * FROM {{category_pairs}} WHERE average_salary IS NOT NULL
