WITH members AS (
    SELECT job_post_id, category_name, count(*) OVER (PARTITION BY category_name) AS postings
    FROM {{category_pairs}}
    GROUP BY job_post_id, category_name
), shared AS (
    SELECT
        a.category_name AS category_a, b.category_name AS category_b,
        a.postings AS postings_a, b.postings AS postings_b, count(*) AS shared_postings
    FROM members a
    JOIN members b ON a.job_post_id = b.job_post_id AND a.category_name < b.category_name
    GROUP BY ALL
)
SELECT
    *,
    shared_postings / (postings_a + postings_b - shared_postings) AS jaccard,
    shared_postings * (SELECT count(DISTINCT job_post_id) FROM members)
        / (postings_a * postings_b) AS lift
FROM shared
