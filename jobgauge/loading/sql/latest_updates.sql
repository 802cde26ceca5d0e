-- Each posting id's newest update.
SELECT *
FROM job_updates
WHERE metadata_jobpostid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY metadata_jobpostid ORDER BY exported_at DESC NULLS LAST, source_order DESC
) = 1
