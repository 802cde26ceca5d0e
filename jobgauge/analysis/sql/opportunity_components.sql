-- The mean rank of equal values is halfway between their first and their last place.
WITH ranked AS (
    SELECT
        *,
        50 / count(*) OVER (PARTITION BY scope) AS unit,
        unit * (rank() OVER postings + count(*) OVER postings) AS posting_score,
        unit * (rank() OVER vacancies + count(*) OVER vacancies) AS vacancy_score,
        unit * (rank() OVER salary + count(*) OVER salary) AS salary_score,
        unit * (rank() OVER experience + count(*) OVER experience) AS low_experience_score,
        unit * (rank() OVER beginners + count(*) OVER beginners) AS entry_level_score
    FROM {{large_categories}}
    WHERE total_vacancies IS NOT NULL
      AND median_average_salary IS NOT NULL
      AND median_min_years_experience IS NOT NULL
    WINDOW
        postings AS (PARTITION BY scope ORDER BY total_job_postings),
        vacancies AS (PARTITION BY scope ORDER BY total_vacancies),
        salary AS (PARTITION BY scope ORDER BY median_average_salary),
        experience AS (PARTITION BY scope ORDER BY median_min_years_experience DESC),
        beginners AS (PARTITION BY scope ORDER BY entry_level_share)
), blended AS (
    SELECT
        *,
        0.5 * posting_score + 0.5 * vacancy_score AS demand_score,
        0.5 * low_experience_score + 0.5 * entry_level_score AS accessibility_score,
        0.4 * demand_score + 0.3 * salary_score + 0.3 * accessibility_score AS opportunity_score
    FROM ranked
)
SELECT *, row_number() OVER (
    PARTITION BY scope ORDER BY round(opportunity_score, 9) DESC, category_name
)::INTEGER AS position
FROM blended
