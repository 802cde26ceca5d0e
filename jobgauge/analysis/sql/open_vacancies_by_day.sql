WITH pairs AS MATERIALIZED {{category_pairs}}, days AS (
    SELECT
        *,
        unnest(generate_series(new_posting_date, expiry_date, INTERVAL 1 DAY))::DATE AS open_day
    FROM pairs
)
SELECT
    category_name,
    open_day,
    count(DISTINCT job_post_id) AS open_postings,
    sum(coalesce(number_of_vacancies, 0))::BIGINT AS open_vacancies
FROM days
WHERE open_day <= (SELECT max(new_posting_date) FROM job_posting)
GROUP BY category_name, open_day
