SELECT 'jobs_raw' AS table_name, count(*) AS row_count FROM jobs_raw
UNION ALL SELECT 'company', count(*) FROM {{company_lookup}}
UNION ALL SELECT 'employment_type', count(*) FROM {{employment_type_lookup}}
UNION ALL SELECT 'position_level', count(*) FROM {{position_level_lookup}}
UNION ALL SELECT 'job_posting', count(metadata_jobpostid) FROM jobs_raw
UNION ALL SELECT 'category', count(*) FROM {{category_lookup}}
UNION ALL SELECT 'job_category', count(*) FROM {{job_category_bridge}}
UNION ALL SELECT 'shortage_metrics', count(DISTINCT category_name) FROM {{category_lookup}}
UNION ALL
SELECT 'posting_categories', count(metadata_jobpostid)
FROM jobs_raw
LEFT JOIN {{job_category_bridge}} ON job_post_id = metadata_jobpostid
