SELECT
    category_name, posting_score, vacancy_score, demand_score, salary_score,
    low_experience_score, entry_level_score, accessibility_score, opportunity_score
FROM {{opportunity_components}}
