WITH opportunity AS (
    UNPIVOT {{opportunity_components category_pairs=default_pairs}}
    ON opportunity_score, demand_score, salary_score, accessibility_score,
       total_job_postings, total_vacancies, median_average_salary, entry_level_share_percent
    INTO NAME sort_key VALUE value
), shortage AS (
    UNPIVOT {{shortage_components category_pairs=default_pairs}}
    ON talent_shortage_signal_score, demand_score, weak_interest_score,
       total_vacancies, applications_per_vacancy, median_average_salary
    INTO NAME sort_key VALUE value
), points AS (
    SELECT *, unnest(['asc', 'desc']) AS direction
    FROM (
        SELECT 'opportunity_ranking' AS report, sort_key, category_name, value FROM opportunity
        UNION ALL SELECT 'shortage_ranking', sort_key, category_name, value FROM shortage
    )
)
SELECT report, sort_key, direction, row_number() OVER (
    PARTITION BY report, sort_key, direction
    ORDER BY round(if(direction = 'asc', value, -value), 9), category_name
)::INTEGER AS position, category_name, value
FROM points
QUALIFY position <= 10
