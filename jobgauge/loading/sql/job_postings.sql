SELECT
    job_post_id, title, company_id, employment_type_id, position_level_id,
    minimum_years_experience, number_of_vacancies, salary_minimum, salary_maximum, average_salary,
    total_applications, total_views, new_posting_date, original_posting_date, expiry_date
FROM {{typed_rows}}
LEFT JOIN {{company_lookup}} USING (company_name)
LEFT JOIN {{employment_type_lookup}} USING (employment_type_name)
LEFT JOIN {{position_level_lookup}} USING (position_level_name)
