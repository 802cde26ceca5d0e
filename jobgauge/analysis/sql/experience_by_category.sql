SELECT
    position, category_name, total_job_postings,
    median_min_years_experience, average_min_years_experience
FROM {{top_lists}}
WHERE report = 'experience_by_category' AND position <= 10
