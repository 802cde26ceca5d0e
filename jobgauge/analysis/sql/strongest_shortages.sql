-- The shortage ranking of all pairs.
SELECT
    position, category_name, total_job_postings, total_vacancies, total_applications,
    applications_per_vacancy, views_per_posting, median_average_salary,
    demand_score, weak_interest_score, salary_attractiveness_score, talent_shortage_signal_score
FROM {{shortage_components}}
WHERE position <= 10
