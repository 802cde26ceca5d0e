WITH offered(report, sort_keys) AS (
    VALUES
        ('top_categories_by_postings', ['total_job_postings']),
        ('top_categories_by_vacancies', ['total_vacancies']),
        ('salary_by_category', ['median_average_salary', 'median_salary_minimum',
                                'median_salary_maximum', 'total_job_postings']),
        ('experience_by_category', ['median_min_years_experience', 'average_min_years_experience',
                                    'total_job_postings']),
        ('entry_level_categories', ['entry_level_job_postings'])
), listed AS (
    SELECT
        report, category_name, COLUMNS('^(total|median|average)_')::DOUBLE,
        total_job_postings::DOUBLE AS entry_level_job_postings
    FROM {{top_lists}}
    WHERE position <= 10
), points AS (
    SELECT *, unnest(['asc', 'desc']) AS direction
    FROM listed
    UNPIVOT INCLUDE NULLS (value FOR sort_key IN (COLUMNS(* EXCLUDE (report, category_name))))
)
SELECT report, sort_key, direction, row_number() OVER (
    PARTITION BY report, sort_key, direction
    ORDER BY if(direction = 'asc', value, -value) NULLS LAST, category_name
)::INTEGER AS position, category_name, value
FROM points
JOIN offered USING (report)
WHERE list_contains(sort_keys, sort_key)
