SELECT
    position, category_name, total_job_postings AS entry_level_job_postings,
    median_average_salary, median_min_years_experience
FROM {{top_lists}}
WHERE report = 'entry_level_categories' AND position <= 10
