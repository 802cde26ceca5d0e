-- The five top lists of each scope before their cut, with the columns of all of them.
WITH pairs AS {{category_pairs}}, listed AS (
    SELECT 'top_categories_by_postings' AS report, * FROM pairs
    UNION ALL SELECT 'top_categories_by_vacancies', * FROM pairs
    UNION ALL SELECT 'salary_by_category', * FROM pairs WHERE average_salary IS NOT NULL
    UNION ALL SELECT 'experience_by_category', * FROM pairs
        WHERE minimum_years_experience IS NOT NULL
    UNION ALL SELECT 'entry_level_categories', * FROM pairs WHERE minimum_years_experience <= 1
), measured AS (
    SELECT
        scope,
        report,
        category_name,
        count(DISTINCT job_post_id) AS total_job_postings,
        sum(number_of_vacancies)::BIGINT AS total_vacancies,
        median(COLUMNS('salary')) AS 'median_\0',
        median(minimum_years_experience) AS median_min_years_experience,
        avg(minimum_years_experience) AS average_min_years_experience
    FROM listed
    GROUP BY scope, report, category_name
), valued AS (
    SELECT *, CASE report
        WHEN 'top_categories_by_vacancies' THEN total_vacancies
        WHEN 'salary_by_category' THEN median_average_salary
        WHEN 'experience_by_category' THEN median_min_years_experience
        ELSE total_job_postings
    END::DOUBLE AS value
    FROM measured
)
SELECT *, row_number() OVER (
    PARTITION BY scope, report
    ORDER BY
        if(report = 'experience_by_category', value, -value) NULLS LAST,
        if(report = 'experience_by_category', total_job_postings, 0) DESC,
        category_name
)::INTEGER AS position
FROM valued
