-- a and b are the first two weights, in tenths.
WITH weighted AS (
    SELECT 'opportunity' AS score_name, category_name, a, b, a = 4 AND b = 3 AS is_default,
        a * demand_score + b * salary_score + (10 - a - b) * accessibility_score AS score
    FROM (
        SELECT *, unnest(range(11 - a)) AS b
        FROM (SELECT *, unnest(range(11)) AS a FROM {{opportunity_scores}})
    )
    UNION ALL
    SELECT 'shortage', category_name, a, 10 - a, a = 6,
        a * demand_score + (10 - a) * weak_interest_score
    FROM (SELECT *, unnest(range(11)) AS a FROM {{shortage_scores}})
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY score_name, a, b ORDER BY round(score, 7) DESC)::INTEGER AS place
    FROM weighted
)
SELECT
    score_name,
    category_name,
    max(place) FILTER (is_default) AS default_rank,
    min(place) AS best_rank,
    max(place) AS worst_rank,
    (count(*) FILTER (place <= 10))::INTEGER AS top_ten_weightings
FROM ranked
GROUP BY score_name, category_name
