SELECT
    selection_id, category_name,
    total_job_postings, total_vacancies, total_applications, total_views,
    median_average_salary, applications_per_vacancy, applications_per_posting, views_per_posting
FROM {{selection_measures}}
WHERE total_job_postings >= shortage_min_postings
