SELECT
    job_post_id,
    average_salary,
    50 * (rank() OVER up + count(*) OVER up) / count(*) OVER () AS ascending_score,
    50 * (rank() OVER down + count(*) OVER down) / count(*) OVER () AS descending_score
FROM job_posting
WHERE average_salary IS NOT NULL
WINDOW up AS (ORDER BY average_salary), down AS (ORDER BY average_salary DESC)
