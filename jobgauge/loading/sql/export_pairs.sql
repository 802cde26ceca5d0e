-- The posting-category pairs that the export yields.
SELECT 0 AS scope, *
FROM {{typed_rows}}
JOIN {{job_category_bridge}} USING (job_post_id)
JOIN {{category_lookup}} USING (category_id)
