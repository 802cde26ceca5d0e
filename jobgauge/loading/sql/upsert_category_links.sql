WITH links AS (
    SELECT * FROM job_category ANTI JOIN job_updates ON job_post_id = metadata_jobpostid
    UNION ALL
    SELECT * FROM {{job_category_bridge export_rows=latest_updates}}
)
SELECT links.*, coalesce(stored.category_name, fresh.category_name) AS category_name
FROM links
LEFT JOIN category stored ON stored.category_id = links.category_id
LEFT JOIN {{category_lookup export_rows=latest_updates}} fresh
  ON fresh.category_id = links.category_id
