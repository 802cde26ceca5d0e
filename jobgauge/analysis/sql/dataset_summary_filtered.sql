WITH kept AS (SELECT * FROM {{selected_pairs}} LEFT JOIN company USING (company_id))
SELECT
    selection_id,
    count(DISTINCT kept.job_post_id) AS total_unique_job_postings,
    count(DISTINCT kept.category_name) AS total_categories,
    count(DISTINCT kept.company_name) AS total_companies,
    min(kept.new_posting_date) AS earliest_posting_date,
    max(kept.new_posting_date) AS latest_posting_date
FROM filter_selections
LEFT JOIN kept ON kept.scope = selection_id
GROUP BY selection_id
