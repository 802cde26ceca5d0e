WITH own_pairs AS (
    SELECT 0 AS scope, *
    FROM {{named_update_items}}
    SEMI JOIN {{latest_updates}} USING (source_order)
    QUALIFY row_number() OVER (PARTITION BY source_order, category_id ORDER BY category_order) = 1
)
SELECT
    position, category_name, total_job_postings, total_vacancies,
    applications_per_vacancy, talent_shortage_signal_score
FROM {{shortage_components large_categories=category_measures category_pairs=given_pairs}}
