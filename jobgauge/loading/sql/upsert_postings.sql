WITH latest AS {{typed_rows export_rows=latest_updates}},
stored AS (
    SELECT 'company_name' AS lookup, company_name AS label, company_id AS id FROM company
    UNION ALL
    SELECT 'employment_type_name', employment_type_name, employment_type_id FROM employment_type
    UNION ALL
    SELECT 'position_level_name', position_level_name, position_level_id FROM position_level
), fresh AS (
    SELECT lookup, label
    FROM (UNPIVOT latest ON company_name, employment_type_name, position_level_name
          INTO NAME lookup VALUE label)
    EXCEPT SELECT lookup, label FROM stored
), ids AS (
    SELECT lookup, label, min(id) AS id FROM stored GROUP BY ALL
    UNION ALL
    SELECT lookup, label, row_number() OVER (PARTITION BY lookup ORDER BY label)
        + (SELECT coalesce(max(id), 0) FROM stored WHERE stored.lookup = fresh.lookup)
    FROM fresh
)
SELECT * FROM job_posting ANTI JOIN latest USING (job_post_id)
UNION ALL
SELECT
    job_post_id,
    title,
    (SELECT id FROM ids WHERE lookup = 'company_name' AND label = company_name),
    (SELECT id FROM ids WHERE lookup = 'employment_type_name' AND label = employment_type_name),
    (SELECT id FROM ids WHERE lookup = 'position_level_name' AND label = position_level_name),
    minimum_years_experience, number_of_vacancies, salary_minimum, salary_maximum, average_salary,
    total_applications, total_views, new_posting_date, original_posting_date, expiry_date
FROM latest
