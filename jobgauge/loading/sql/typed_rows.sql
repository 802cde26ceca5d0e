-- The export rows that have an id, with cleaned labels and typed values.
WITH typed AS (
    SELECT
        source_order,
        max(label) FILTER (column_name = 'postedcompany_name') AS company_name,
        max(label) FILTER (column_name = 'employmenttypes') AS employment_type_name,
        max(label) FILTER (column_name = 'positionlevels') AS position_level_name,
        max(whole) FILTER (column_name = 'minimumyearsexperience') AS minimum_years_experience,
        max(whole) FILTER (column_name = 'numberofvacancies') AS number_of_vacancies,
        max(amount) FILTER (column_name = 'salary_minimum') AS salary_minimum,
        max(amount) FILTER (column_name = 'salary_maximum') AS salary_maximum,
        max(amount) FILTER (column_name = 'average_salary') AS average_salary,
        max(whole) FILTER (column_name = 'metadata_totalnumberjobapplication')
            AS total_applications,
        max(whole) FILTER (column_name = 'metadata_totalnumberofview') AS total_views,
        max(day) FILTER (column_name = 'metadata_newpostingdate') AS new_posting_date,
        max(day) FILTER (column_name = 'metadata_originalpostingdate') AS original_posting_date,
        max(day) FILTER (column_name = 'metadata_expirydate') AS expiry_date
    FROM {{typed_cells}}
    GROUP BY source_order
)
SELECT r.source_order, r.metadata_jobpostid AS job_post_id, r.title, typed.* EXCLUDE (source_order)
FROM {{export_rows}} r
JOIN typed ON typed.source_order = r.source_order
WHERE r.metadata_jobpostid IS NOT NULL
