WITH postings AS (
    SELECT true AS is_stored, *
    FROM job_posting
    LEFT JOIN company USING (company_id)
    LEFT JOIN employment_type USING (employment_type_id)
    LEFT JOIN position_level USING (position_level_id)
    UNION ALL BY NAME
    SELECT false AS is_stored, * FROM {{typed_rows}}
), columns AS (
    SELECT unnest([
        'minimum_years_experience', 'number_of_vacancies', 'salary_minimum', 'salary_maximum',
        'average_salary', 'total_applications', 'total_views',
        'company_name', 'employment_type_name', 'position_level_name', 'category_name'
    ]) AS column_name
), cells AS (
    SELECT is_stored, column_name, to_json(postings) ->> column_name AS value
    FROM postings, columns WHERE column_name <> 'category_name'
    UNION ALL SELECT true, 'category_name', category_name FROM {{posting_categories}}
    UNION ALL SELECT false, 'category_name', category_name FROM {{rebuild_warehouse}}
), counts AS (
    SELECT column_name, value,
        count(*) FILTER (is_stored) AS old, count(*) FILTER (NOT is_stored) AS new
    FROM cells
    GROUP BY ALL
), shares AS (
    SELECT column_name, value,
        old / nullif(sum(old) OVER whole, 0) - new / nullif(sum(new) OVER whole, 0) AS shift
    FROM counts
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name)
), shifts AS (
    SELECT *, sum(shift) OVER (PARTITION BY column_name ORDER BY try_cast(value AS DOUBLE)) AS so_far
    FROM shares
)
SELECT
    column_name,
    coalesce(sum(old) FILTER (value IS NOT NULL), 0)::BIGINT AS stored_values,
    coalesce(sum(new) FILTER (value IS NOT NULL), 0)::BIGINT AS export_values,
    coalesce(sum(old) FILTER (value IS NULL), 0)::BIGINT AS stored_nulls,
    coalesce(sum(new) FILTER (value IS NULL), 0)::BIGINT AS export_nulls,
    count(value) FILTER (old = 0) AS new_values,
    if(column_name LIKE '%name', sum(abs(shift)) / 2, max(abs(so_far))) AS distance
FROM columns
LEFT JOIN counts USING (column_name)
LEFT JOIN shifts USING (column_name, value)
GROUP BY column_name
