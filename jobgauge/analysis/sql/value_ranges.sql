SELECT
    min(average_salary) AS min_average_salary,
    max(average_salary) AS max_average_salary,
    min(minimum_years_experience) AS min_years_experience,
    max(minimum_years_experience) AS max_years_experience,
    min(new_posting_date) AS min_posting_date,
    max(new_posting_date) AS max_posting_date
FROM job_posting
