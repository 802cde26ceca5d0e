-- The standard measures per scope and category. A decimal median is cut toward zero to cents.
SELECT
    scope,
    category_name,
    count(DISTINCT job_post_id) AS total_job_postings,
    count(DISTINCT job_post_id) FILTER (minimum_years_experience <= 1) AS entry_level_job_postings,
    sum(number_of_vacancies)::BIGINT AS total_vacancies,
    sum(pairs.total_applications)::BIGINT AS total_applications,
    sum(pairs.total_views)::BIGINT AS total_views,
    median(average_salary) AS median_average_salary,
    median(minimum_years_experience) AS median_min_years_experience,
    entry_level_job_postings / total_job_postings AS entry_level_share,
    100 * entry_level_job_postings / total_job_postings AS entry_level_share_percent,
    sum(pairs.total_applications) / nullif(total_vacancies, 0) AS applications_per_vacancy,
    sum(pairs.total_applications) / total_job_postings AS applications_per_posting,
    sum(pairs.total_views) / total_job_postings AS views_per_posting
FROM {{category_pairs}} pairs
GROUP BY scope, category_name
