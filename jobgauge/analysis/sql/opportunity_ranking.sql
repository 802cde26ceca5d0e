SELECT
    position, category_name, total_job_postings, total_vacancies, median_average_salary,
    median_min_years_experience, entry_level_share_percent,
    demand_score, salary_score, accessibility_score, opportunity_score
FROM {{opportunity_components category_pairs=default_pairs}}
WHERE position <= 10
