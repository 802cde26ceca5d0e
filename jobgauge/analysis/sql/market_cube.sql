WITH postings AS (
    SELECT *
    FROM job_posting
    LEFT JOIN employment_type USING (employment_type_id)
    LEFT JOIN position_level USING (position_level_id)
), names AS (
    SELECT DISTINCT job_post_id, category_name FROM job_category JOIN category USING (category_id)
), entries AS (
    SELECT 0 AS over_categories, * FROM postings LEFT JOIN names USING (job_post_id)
    UNION ALL BY NAME
    SELECT 4 AS over_categories, * FROM postings
)
SELECT
    (over_categories + grouping(employment_type_name, position_level_name))::INTEGER AS rolled_up,
    category_name,
    employment_type_name,
    position_level_name,
    count(DISTINCT job_post_id) AS total_job_postings,
    sum(number_of_vacancies)::BIGINT AS total_vacancies,
    sum(total_applications)::BIGINT AS total_applications
FROM entries
GROUP BY over_categories, category_name, CUBE (employment_type_name, position_level_name)
