WITH reports AS (
    SELECT report, position, category_name AS label, value FROM {{top_lists}}
    UNION ALL
    SELECT
        'dataset_summary',
        unnest([1, 2, 3]),
        unnest(['total_unique_job_postings', 'total_categories', 'total_companies']),
        unnest([total_unique_job_postings, total_categories, total_companies])
    FROM {{dataset_summary}}
    UNION ALL
    SELECT
        'category_summary',
        row_number() OVER (ORDER BY total_job_postings DESC, category_name)::INTEGER,
        category_name,
        total_job_postings
    FROM {{category_summary}}
    UNION ALL
    SELECT 'shortage_candidates', position, category_name, total_vacancies
    FROM {{shortage_candidates}}
    UNION ALL
    SELECT 'opportunity_scores', position, category_name, opportunity_score
    FROM {{opportunity_components}}
    UNION ALL
    SELECT 'shortage_scores', position, category_name, talent_shortage_signal_score
    FROM {{shortage_components}}
)
SELECT * FROM reports WHERE position <= 10
