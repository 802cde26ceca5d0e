SELECT
    if(
        bool_and(coalesce(expiry_date < DATE '2024-01-01', false)) OVER (PARTITION BY job_post_id),
        'archive',
        'live'
    ) AS store,
    *
FROM {{posting_categories}}
