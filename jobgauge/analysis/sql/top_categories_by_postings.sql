SELECT position, category_name, total_job_postings
FROM {{top_lists}}
WHERE report = 'top_categories_by_postings' AND position <= 10
