SELECT *
FROM {{posting_categories}}
WHERE category_name IN ('Plant and Machines', 'Software and Cloud', 'Children''s Day Care')
  AND coalesce(average_salary BETWEEN 3000 AND 10000, true)
  AND coalesce(minimum_years_experience BETWEEN 0 AND 5, true)
  AND new_posting_date BETWEEN DATE '2023-02-24' AND DATE '2024-05-29'
