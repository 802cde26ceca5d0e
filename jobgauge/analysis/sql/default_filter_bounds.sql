SELECT
    trunc(min_average_salary)::BIGINT AS salary_from,
    if(max_average_salary > 30000, 30000, trunc(max_average_salary))::BIGINT AS salary_to,
    min_years_experience AS experience_from,
    if(max_years_experience > 20, 20, max_years_experience) AS experience_to,
    min_posting_date AS date_from,
    max_posting_date AS date_to
FROM {{value_ranges}}
