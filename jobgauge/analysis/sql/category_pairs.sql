-- Each posting row with each category of its id. Rows of one scope are compared with one another.
SELECT 0 AS scope, job_posting.*, category_name
FROM job_posting
JOIN job_category USING (job_post_id)
JOIN category USING (category_id)
