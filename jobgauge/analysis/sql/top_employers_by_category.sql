WITH own_pairs AS (
    SELECT * REPLACE (company_name AS scope) FROM {{category_pairs}} JOIN company USING (company_id)
)
SELECT
    category_name,
    row_number() OVER (
        PARTITION BY category_name ORDER BY employer.total_vacancies DESC, employer.scope
    )::INTEGER AS position,
    employer.scope AS company_name,
    employer.total_job_postings,
    employer.total_vacancies,
    employer.total_vacancies / nullif(everyone.total_vacancies, 0) AS vacancy_share
FROM {{category_measures category_pairs=given_pairs}} employer
JOIN {{category_measures}} everyone USING (category_name)
WHERE employer.total_vacancies > 0
QUALIFY position <= 5
