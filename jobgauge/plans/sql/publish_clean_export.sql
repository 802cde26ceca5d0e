-- In a CSV file, an empty text can't be told from null.
WITH cells AS (
    SELECT job_post_id, to_json(
        list({id: category_id, category: category_name} ORDER BY category_order, category_id)
    )::VARCHAR AS cell
    FROM job_category JOIN category USING (category_id)
    GROUP BY job_post_id
)
SELECT
    nullif(job_post_id, '') AS metadata_jobpostid,
    nullif(title, '') AS title,
    nullif(company_name, '') AS postedcompany_name,
    nullif(employment_type_name, '') AS employmenttypes,
    nullif(position_level_name, '') AS positionlevels,
    coalesce(cell, '[]') AS categories,
    minimum_years_experience::VARCHAR AS minimumyearsexperience,
    number_of_vacancies::VARCHAR AS numberofvacancies,
    salary_minimum::VARCHAR AS salary_minimum,
    salary_maximum::VARCHAR AS salary_maximum,
    average_salary::VARCHAR AS average_salary,
    total_applications::VARCHAR AS metadata_totalnumberjobapplication,
    total_views::VARCHAR AS metadata_totalnumberofview,
    new_posting_date::VARCHAR AS metadata_newpostingdate,
    original_posting_date::VARCHAR AS metadata_originalpostingdate,
    expiry_date::VARCHAR AS metadata_expirydate
FROM job_posting
LEFT JOIN company USING (company_id)
LEFT JOIN employment_type USING (employment_type_id)
LEFT JOIN position_level USING (position_level_id)
LEFT JOIN cells USING (job_post_id)
