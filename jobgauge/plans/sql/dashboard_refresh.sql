WITH summary AS (
    SELECT [
        count(DISTINCT job_post_id), count(DISTINCT category_name), count(DISTINCT company_name)
    ] AS counts
    FROM {{default_pairs}}
    LEFT JOIN company USING (company_id)
)
SELECT
    'dataset_summary' AS report,
    unnest([1, 2, 3]) AS position,
    unnest(['total_unique_job_postings', 'total_categories', 'total_companies']) AS label,
    unnest(counts)::DOUBLE AS value
FROM summary
UNION ALL
SELECT report, position, category_name, value
FROM {{top_lists category_pairs=default_pairs}}
WHERE position <= 10
UNION ALL
SELECT 'opportunity_ranking', position, category_name, opportunity_score
FROM {{opportunity_ranking}}
UNION ALL
SELECT 'shortage_ranking', position, category_name, talent_shortage_signal_score
FROM {{shortage_ranking}}
