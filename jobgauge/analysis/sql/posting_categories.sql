SELECT
    job_post_id, title, company_name, employment_type_name, position_level_name,
    category.category_id, category_name,
    minimum_years_experience, number_of_vacancies, salary_minimum, salary_maximum, average_salary,
    total_applications, total_views, new_posting_date, original_posting_date, expiry_date
FROM job_posting
LEFT JOIN company USING (company_id)
LEFT JOIN employment_type USING (employment_type_id)
LEFT JOIN position_level USING (position_level_id)
LEFT JOIN job_category USING (job_post_id)
LEFT JOIN category ON category.category_id = job_category.category_id
