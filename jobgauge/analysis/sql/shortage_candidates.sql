SELECT row_number() OVER (ORDER BY total_vacancies DESC, category_name)::INTEGER AS position, *
FROM {{shortage_metrics}}
WHERE total_job_postings >= 100 AND applications_per_vacancy IS NOT NULL
