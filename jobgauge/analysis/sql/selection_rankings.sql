WITH measures AS {{selection_measures}},
opportunity AS (
    WITH own_measures AS (
        SELECT * FROM measures WHERE total_job_postings >= opportunity_min_postings
    )
    SELECT *, 'opportunity' AS score_name, opportunity_score AS score
    FROM {{opportunity_components large_categories=given_measures}}
), shortage AS (
    WITH own_measures AS (SELECT * FROM measures WHERE total_job_postings >= shortage_min_postings)
    SELECT *, 'shortage' AS score_name, talent_shortage_signal_score AS score
    FROM {{shortage_components large_categories=given_measures}}
)
SELECT selection_id, score_name, position, category_name, total_job_postings, score
FROM (SELECT * FROM opportunity UNION ALL BY NAME SELECT * FROM shortage)
WHERE position <= top_n
