SELECT
    job_post_id,
    category_name,
    average_salary,
    median_average_salary AS category_median,
    CASE
        WHEN average_salary <= 1 THEN 'placeholder'
        WHEN average_salary < 0.25 * category_median THEN 'low'
        WHEN average_salary > 4 * category_median THEN 'high'
    END AS reason
FROM {{salaried_pairs}}
JOIN {{category_measures}} USING (category_name)
WHERE reason IS NOT NULL
