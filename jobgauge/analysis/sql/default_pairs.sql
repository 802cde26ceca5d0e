-- The pairs that an untouched dashboard keeps.
SELECT pairs.*
FROM {{category_pairs}} pairs
JOIN {{default_filter_bounds}}
  ON (average_salary IS NULL OR average_salary BETWEEN salary_from AND salary_to)
 AND (minimum_years_experience IS NULL
      OR minimum_years_experience BETWEEN experience_from AND experience_to)
WHERE new_posting_date IS NOT NULL
