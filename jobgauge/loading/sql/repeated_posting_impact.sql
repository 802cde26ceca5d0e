WITH per_id AS (
    SELECT
        category_name,
        job_post_id,
        sum(number_of_vacancies) AS all_vacancies,
        max(number_of_vacancies) AS most_vacancies,
        sum(total_applications) AS all_applications,
        max(total_applications) AS most_applications
    FROM {{category_pairs}}
    GROUP BY ALL
), repeated AS (
    SELECT job_post_id FROM job_posting GROUP BY job_post_id HAVING count(*) > 1
)
SELECT
    category_name,
    count(*) AS total_job_postings,
    count(*) FILTER (job_post_id IN (SELECT job_post_id FROM repeated)) AS repeated_postings,
    sum(all_vacancies)::BIGINT AS total_vacancies,
    sum(most_vacancies)::BIGINT AS single_vacancies,
    sum(all_applications)::BIGINT AS total_applications,
    sum(most_applications)::BIGINT AS single_applications
FROM per_id
GROUP BY category_name
