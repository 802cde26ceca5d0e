WITH items AS {{extract_categories}}, typed AS {{typed_rows}}
SELECT source_order, metadata_jobpostid AS job_post_id, 'missing_id' AS reason
FROM jobs_raw WHERE metadata_jobpostid IS NULL
UNION
SELECT source_order, job_post_id, 'blank_company' FROM typed WHERE company_name IS NULL
UNION
SELECT source_order, job_post_id, 'blank_employment_type'
FROM typed WHERE employment_type_name IS NULL
UNION
SELECT source_order, job_post_id, 'blank_position_level'
FROM typed WHERE position_level_name IS NULL
UNION
SELECT source_order, job_post_id, 'no_categories' FROM typed ANTI JOIN items USING (source_order)
UNION
SELECT source_order, job_post_id, 'repeated_link'
FROM items
QUALIFY row_number() OVER (
    PARTITION BY job_post_id, category_id ORDER BY source_order, category_order
) > 1
