-- The measures of the categories that reach the default threshold.
SELECT * FROM {{category_measures}} WHERE total_job_postings >= 100
