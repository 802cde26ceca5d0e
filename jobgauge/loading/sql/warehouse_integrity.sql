SELECT
    'repeated_id' AS check_name,
    count(*) AS rows_checked,
    count(*) - count(DISTINCT job_post_id) AS violations
FROM job_posting
UNION ALL
SELECT 'unknown_company', count(*), count(p.company_id) - count(l.company_id)
FROM job_posting p LEFT JOIN company l ON p.company_id = l.company_id
UNION ALL
SELECT 'unknown_employment_type', count(*),
    count(p.employment_type_id) - count(l.employment_type_id)
FROM job_posting p LEFT JOIN employment_type l ON p.employment_type_id = l.employment_type_id
UNION ALL
SELECT 'unknown_position_level', count(*), count(p.position_level_id) - count(l.position_level_id)
FROM job_posting p LEFT JOIN position_level l ON p.position_level_id = l.position_level_id
UNION ALL
SELECT 'posting_without_link', count(*),
    count(*) FILTER (job_post_id NOT IN (SELECT job_post_id FROM job_category))
FROM job_posting
UNION ALL
SELECT 'salary_order', count(*), count(*) FILTER (salary_minimum > salary_maximum)
FROM job_posting
UNION ALL
SELECT 'link_without_posting', count(*),
    count(*) FILTER (job_post_id NOT IN (SELECT job_post_id FROM job_posting))
FROM job_category
UNION ALL
SELECT 'link_without_category', count(*),
    count(*) FILTER (category_id NOT IN (SELECT category_id FROM category))
FROM job_category
UNION ALL
SELECT 'unused_company', count(*),
    count(*) - count(*) FILTER (company_id IN (SELECT company_id FROM job_posting))
FROM company
UNION ALL
SELECT 'unused_category', count(*),
    count(*) FILTER (category_id NOT IN (SELECT category_id FROM job_category))
FROM category
UNION ALL
SELECT 'shared_category_name', count(*), count(*) FILTER (namesakes > 1)
FROM (SELECT count(*) OVER (PARTITION BY category_name) AS namesakes FROM category)
