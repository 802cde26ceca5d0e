WITH bounded AS (
    SELECT *, (SELECT bounds FROM {{default_filter_bounds}} bounds) AS b FROM {{category_pairs}}
), tested AS (
    SELECT
        *,
        coalesce(average_salary BETWEEN b.salary_from AND b.salary_to, true) AS salary_passes,
        coalesce(minimum_years_experience BETWEEN b.experience_from AND b.experience_to, true)
            AS experience_passes,
        new_posting_date IS NOT NULL AS date_passes
    FROM bounded
), postings AS (
    SELECT
        category_name,
        bool_or(salary_passes AND experience_passes AND date_passes) AS is_shown,
        bool_or(COLUMNS('_passes'))
    FROM tested
    GROUP BY category_name, job_post_id
)
SELECT
    category_name,
    count(*) AS total_job_postings,
    count(*) FILTER (NOT is_shown) AS hidden_postings,
    count(*) FILTER (NOT salary_passes) AS hidden_by_salary,
    count(*) FILTER (NOT experience_passes) AS hidden_by_experience,
    count(*) FILTER (NOT date_passes) AS hidden_by_date,
    hidden_postings / total_job_postings AS hidden_share
FROM postings
GROUP BY category_name
