SELECT position, category_name, total_vacancies
FROM {{top_lists}}
WHERE report = 'top_categories_by_vacancies' AND position <= 10
