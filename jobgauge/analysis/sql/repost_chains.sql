WITH gaps AS (
    SELECT *, new_posting_date - lag(new_posting_date) OVER (
        PARTITION BY company_id, title_key ORDER BY new_posting_date
    ) AS gap
    FROM {{titled_postings}}
    WHERE company_id IS NOT NULL AND new_posting_date IS NOT NULL
), chained AS (
    SELECT *, count(*) FILTER (gap > 45) OVER (
        PARTITION BY company_id, title_key ORDER BY new_posting_date
    ) AS chain_number
    FROM gaps
)
SELECT
    company_id,
    title_key,
    min(new_posting_date) AS first_date,
    max(new_posting_date) AS last_date,
    count(DISTINCT job_post_id) AS total_job_postings,
    sum(total_applications)::BIGINT AS total_applications
FROM chained
GROUP BY company_id, title_key, chain_number
HAVING total_job_postings >= 2
