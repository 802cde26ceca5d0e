SELECT
    category_name, total_job_postings, total_vacancies, median_average_salary,
    median_min_years_experience, entry_level_job_postings, entry_level_share
FROM {{large_categories}}
