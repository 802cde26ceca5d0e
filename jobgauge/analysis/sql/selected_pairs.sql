-- The pairs that each saved selection keeps, with the selection as their scope.
SELECT pairs.* REPLACE (selection_id AS scope)
FROM {{category_pairs}} pairs
JOIN filter_selections
  ON (len(category_names) = 0 OR list_contains(category_names, category_name))
 AND (average_salary IS NULL OR average_salary BETWEEN salary_from AND salary_to)
 AND (minimum_years_experience IS NULL
      OR minimum_years_experience BETWEEN experience_from AND experience_to)
 AND (date_from IS NULL OR date_to IS NULL OR new_posting_date BETWEEN date_from AND date_to)
