SELECT
    job_post_id, title, company_name, employment_type_name, position_level_name,
    category_id, category_name,
    minimum_years_experience, number_of_vacancies, salary_minimum, salary_maximum, average_salary,
    total_applications, total_views, new_posting_date, original_posting_date, expiry_date
FROM {{typed_rows}}
LEFT JOIN {{job_category_bridge}} USING (job_post_id)
LEFT JOIN {{category_lookup}} USING (category_id)
