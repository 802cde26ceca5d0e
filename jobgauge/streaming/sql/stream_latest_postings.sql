SELECT
    job_post_id, source_order, exported_at, typed.title, company_name,
    number_of_vacancies, typed.average_salary, total_applications, total_views, expiry_date
FROM {{typed_rows export_rows=latest_updates}} typed
JOIN job_updates USING (source_order)
