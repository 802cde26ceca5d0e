WITH readings AS (
    SELECT typed.*, exported_at,
        [typed.average_salary::VARCHAR, number_of_vacancies::VARCHAR, expiry_date::VARCHAR] AS state
    FROM {{typed_rows export_rows=update_rows}} typed
    JOIN job_updates USING (source_order)
    WHERE exported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_post_id, exported_at ORDER BY source_order DESC) = 1
), changes AS (
    SELECT *
    FROM readings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY job_post_id ORDER BY exported_at)
)
SELECT
    job_post_id,
    (row_number() OVER in_time)::INTEGER AS version_number,
    exported_at AS valid_from,
    lead(exported_at) OVER in_time AS valid_to,
    average_salary,
    number_of_vacancies,
    expiry_date
FROM changes
WINDOW in_time AS (PARTITION BY job_post_id ORDER BY exported_at)
