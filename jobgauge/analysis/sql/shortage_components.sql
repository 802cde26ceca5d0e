-- The mean rank of equal values is halfway between their first and their last place.
WITH ranked AS (
    SELECT
        *,
        50 / count(*) OVER (PARTITION BY scope) AS unit,
        unit * (rank() OVER postings + count(*) OVER postings) AS posting_demand_score,
        unit * (rank() OVER vacancies + count(*) OVER vacancies) AS vacancy_demand_score,
        unit * (rank() OVER applicants + count(*) OVER applicants) AS low_application_score,
        unit * (rank() OVER readers + count(*) OVER readers) AS low_view_score,
        unit * (rank() OVER salary + count(*) OVER salary) AS salary_attractiveness_score
    FROM {{large_categories}}
    WHERE applications_per_vacancy IS NOT NULL
      AND views_per_posting IS NOT NULL
      AND median_average_salary IS NOT NULL
    WINDOW
        postings AS (PARTITION BY scope ORDER BY total_job_postings),
        vacancies AS (PARTITION BY scope ORDER BY total_vacancies),
        applicants AS (PARTITION BY scope ORDER BY applications_per_vacancy DESC),
        readers AS (PARTITION BY scope ORDER BY views_per_posting DESC),
        salary AS (PARTITION BY scope ORDER BY median_average_salary)
), blended AS (
    SELECT
        *,
        0.5 * posting_demand_score + 0.5 * vacancy_demand_score AS demand_score,
        0.7 * low_application_score + 0.3 * low_view_score AS weak_interest_score,
        0.6 * demand_score + 0.4 * weak_interest_score AS talent_shortage_signal_score
    FROM ranked
)
SELECT *, row_number() OVER (
    PARTITION BY scope ORDER BY round(talent_shortage_signal_score, 9) DESC, category_name
)::INTEGER AS position
FROM blended
