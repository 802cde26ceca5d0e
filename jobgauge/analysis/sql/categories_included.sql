SELECT
    selection_id,
    count(*) FILTER (total_job_postings >= opportunity_min_postings) AS opportunity_included,
    count(total_vacancies + median_average_salary + median_min_years_experience)
        FILTER (total_job_postings >= opportunity_min_postings) AS opportunity_scored,
    count(*) FILTER (total_job_postings >= shortage_min_postings) AS shortage_included,
    count(median_average_salary + applications_per_vacancy + views_per_posting)
        FILTER (total_job_postings >= shortage_min_postings) AS shortage_scored
FROM filter_selections
LEFT JOIN {{category_measures category_pairs=selected_pairs}} ON scope = selection_id
GROUP BY selection_id
