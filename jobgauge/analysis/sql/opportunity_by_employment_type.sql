WITH own_pairs AS (
    SELECT * REPLACE (employment_type_name AS scope)
    FROM {{category_pairs}}
    JOIN employment_type USING (employment_type_id)
), own_measures AS (
    SELECT * FROM {{category_measures category_pairs=given_pairs}} WHERE total_job_postings >= 10
)
SELECT
    scope AS employment_type_name, category_name, total_job_postings,
    demand_score, salary_score, accessibility_score, opportunity_score
FROM {{opportunity_components large_categories=given_measures}}
