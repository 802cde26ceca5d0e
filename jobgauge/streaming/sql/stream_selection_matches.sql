SELECT selection_id, job_post_id, min(source_order) AS first_source_order
FROM {{named_update_items}}
JOIN filter_selections
  ON (len(category_names) = 0 OR list_contains(category_names, category_name))
 AND (average_salary IS NULL OR average_salary BETWEEN salary_from AND salary_to)
 AND (minimum_years_experience IS NULL
      OR minimum_years_experience BETWEEN experience_from AND experience_to)
WHERE job_post_id NOT IN (SELECT job_post_id FROM job_posting)
GROUP BY selection_id, job_post_id
