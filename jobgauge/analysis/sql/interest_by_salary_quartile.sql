WITH placed AS (
    SELECT *, ceil(
        2 * (rank() OVER by_pay + count(*) OVER by_pay) / count(*) OVER (PARTITION BY category_name)
    )::INTEGER AS quartile
    FROM {{salaried_pairs}}
    WINDOW by_pay AS (PARTITION BY category_name ORDER BY average_salary)
)
SELECT
    category_name,
    quartile,
    min(average_salary) AS lowest_salary,
    max(average_salary) AS highest_salary,
    count(DISTINCT job_post_id) AS total_job_postings,
    sum(total_applications) / nullif(sum(number_of_vacancies), 0) AS applications_per_vacancy,
    sum(total_views) / total_job_postings AS views_per_posting
FROM placed
GROUP BY category_name, quartile
