WITH bands AS (
    SELECT
        category_name,
        position_level_name,
        count(*) AS salary_count,
        quantile_cont(average_salary::DOUBLE, [0.1, 0.25, 0.5, 0.75, 0.9]) AS p
    FROM {{salaried_pairs}}
    JOIN position_level USING (position_level_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (p), p[1] AS p10, p[2] AS p25, p[3] AS p50, p[4] AS p75, p[5] AS p90
FROM bands
