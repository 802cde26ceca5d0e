SELECT
    category_name,
    count(*) AS pair_count,
    regr_intercept(average_salary, minimum_years_experience) AS starting_salary,
    regr_slope(average_salary, minimum_years_experience) AS salary_per_year,
    CASE WHEN count(DISTINCT average_salary) > 1
         THEN regr_r2(average_salary, minimum_years_experience) END AS r_squared
FROM {{category_pairs}}
WHERE average_salary > 1 AND average_salary <= 30000 AND minimum_years_experience BETWEEN 0 AND 20
GROUP BY category_name
HAVING count(DISTINCT minimum_years_experience) > 1
