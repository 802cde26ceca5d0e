WITH closings AS (
    SELECT
        job_post_id,
        exported_at::DATE AS export_day,
        last(total_applications ORDER BY exported_at, source_order) AS closing_applications
    FROM {{typed_rows export_rows=update_rows}}
    JOIN job_updates USING (source_order)
    WHERE exported_at IS NOT NULL AND total_applications IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    closing_applications::BIGINT - lag(closing_applications) OVER days AS applications_gained,
    (export_day - lag(export_day) OVER days)::INTEGER AS days_since_previous
FROM closings
WINDOW days AS (PARTITION BY job_post_id ORDER BY export_day)
