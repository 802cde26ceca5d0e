SELECT
    date_trunc('week', new_posting_date)::DATE AS week_start,
    category_id,
    count(DISTINCT job_post_id) AS total_job_postings,
    sum(number_of_vacancies)::BIGINT AS total_vacancies,
    sum(total_applications)::BIGINT AS total_applications
FROM {{typed_rows}}
JOIN (SELECT DISTINCT source_order, category_id FROM {{extract_categories}}) USING (source_order)
WHERE new_posting_date IS NOT NULL
GROUP BY ALL
