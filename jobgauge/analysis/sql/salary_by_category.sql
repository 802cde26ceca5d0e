SELECT
    position, category_name, total_job_postings,
    median_salary_minimum, median_salary_maximum, median_average_salary
FROM {{top_lists}}
WHERE report = 'salary_by_category' AND position <= 10
