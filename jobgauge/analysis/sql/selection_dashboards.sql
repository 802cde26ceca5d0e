WITH measures AS {{selection_measures}},
lists AS (
    SELECT *
    FROM {{top_lists category_pairs=selected_pairs}}
    JOIN filter_selections ON scope = selection_id
    WHERE position <= top_n
), opportunity AS (
    WITH own_measures AS (
        SELECT * FROM measures WHERE total_job_postings >= opportunity_min_postings
    )
    SELECT * FROM {{opportunity_components large_categories=given_measures}}
), shortage AS (
    WITH own_measures AS (SELECT * FROM measures WHERE total_job_postings >= shortage_min_postings)
    SELECT * FROM {{shortage_components large_categories=given_measures}}
), entries AS (
    SELECT selection_id, top_n, report, category_name, total_job_postings,
        ['total_job_postings'] AS sort_keys
    FROM lists WHERE report = 'top_categories_by_postings'
    UNION ALL BY NAME
    SELECT selection_id, top_n, report, category_name, total_vacancies,
        ['total_vacancies'] AS sort_keys
    FROM lists WHERE report = 'top_categories_by_vacancies'
    UNION ALL BY NAME
    SELECT selection_id, top_n, report, category_name, total_job_postings,
        median_salary_minimum, median_salary_maximum, median_average_salary,
        ['median_average_salary', 'median_salary_minimum', 'median_salary_maximum',
         'total_job_postings'] AS sort_keys
    FROM lists WHERE report = 'salary_by_category'
    UNION ALL BY NAME
    SELECT selection_id, top_n, report, category_name, total_job_postings,
        median_min_years_experience, average_min_years_experience,
        ['median_min_years_experience', 'average_min_years_experience',
         'total_job_postings'] AS sort_keys
    FROM lists WHERE report = 'experience_by_category'
    UNION ALL BY NAME
    SELECT selection_id, top_n, report, category_name,
        total_job_postings AS entry_level_job_postings,
        median_average_salary, median_min_years_experience,
        ['entry_level_job_postings'] AS sort_keys
    FROM lists WHERE report = 'entry_level_categories'
    UNION ALL BY NAME
    SELECT selection_id, top_n, 'opportunity_ranking' AS report, category_name, total_job_postings,
        total_vacancies, median_average_salary, median_min_years_experience,
        entry_level_share_percent, demand_score, salary_score, accessibility_score,
        opportunity_score,
        ['opportunity_score', 'demand_score', 'salary_score', 'accessibility_score',
         'total_job_postings', 'total_vacancies', 'median_average_salary',
         'entry_level_share_percent'] AS sort_keys
    FROM opportunity
    UNION ALL BY NAME
    SELECT selection_id, top_n, 'shortage_ranking' AS report, category_name, total_job_postings,
        total_vacancies, total_applications, applications_per_vacancy, views_per_posting,
        median_average_salary, demand_score, weak_interest_score, salary_attractiveness_score,
        talent_shortage_signal_score,
        ['talent_shortage_signal_score', 'demand_score', 'weak_interest_score', 'total_vacancies',
         'applications_per_vacancy', 'median_average_salary'] AS sort_keys
    FROM shortage
), points AS (
    SELECT entries.*, sort_key, direction, (to_json(entries) ->> sort_key)::DOUBLE AS value
    FROM entries, unnest(sort_keys) keys(sort_key), unnest(['asc', 'desc']) directions(direction)
)
SELECT
    selection_id, report, sort_key, direction,
    row_number() OVER (
        PARTITION BY selection_id, report, sort_key, direction
        ORDER BY round(if(direction = 'asc', value, -value), if(sort_key LIKE '%score', 9, 18))
            NULLS LAST, category_name
    )::INTEGER AS position,
    category_name, total_job_postings, total_vacancies, total_applications,
    entry_level_job_postings, median_salary_minimum, median_salary_maximum, median_average_salary,
    median_min_years_experience, average_min_years_experience, entry_level_share_percent,
    applications_per_vacancy, views_per_posting, demand_score, salary_score, accessibility_score,
    opportunity_score, weak_interest_score, salary_attractiveness_score,
    talent_shortage_signal_score
FROM points
QUALIFY position <= top_n
