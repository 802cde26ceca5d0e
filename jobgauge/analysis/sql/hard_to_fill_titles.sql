WITH own_pairs AS (
    SELECT title_key AS scope, *
    FROM {{titled_postings}}
    JOIN job_category USING (job_post_id)
    JOIN category USING (category_id)
)
SELECT
    category_name,
    row_number() OVER (
        PARTITION BY category_name ORDER BY applications_per_vacancy, total_vacancies DESC, scope
    )::INTEGER AS position,
    scope AS title_key,
    total_job_postings, total_vacancies, total_applications, applications_per_vacancy
FROM {{category_measures category_pairs=given_pairs}}
WHERE total_job_postings >= 5 AND total_vacancies > 0 AND total_applications IS NOT NULL
QUALIFY position <= 5
