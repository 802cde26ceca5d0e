-- Each employer is scored as if it were a category.
WITH own_pairs AS (
    SELECT 0 AS scope, *, company_id AS category_name
    FROM job_posting SEMI JOIN company USING (company_id)
), own_measures AS (
    SELECT * FROM {{category_measures category_pairs=given_pairs}} WHERE total_job_postings >= 5
)
SELECT
    company_id, company_name, total_job_postings, total_vacancies,
    applications_per_vacancy, views_per_posting, median_average_salary,
    demand_score, weak_interest_score, salary_attractiveness_score, talent_shortage_signal_score
FROM {{shortage_components large_categories=given_measures}}
JOIN company ON company_id = category_name
