SELECT
    count(DISTINCT job_post_id) AS total_unique_job_postings,
    (SELECT count(*) FROM {{category_measures}}) AS total_categories,
    (SELECT count(DISTINCT company_name) FROM company SEMI JOIN job_posting USING (company_id))
        AS total_companies,
    min(new_posting_date) AS earliest_posting_date,
    max(new_posting_date) AS latest_posting_date
FROM job_posting
