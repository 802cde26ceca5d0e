SELECT
    category_name, posting_demand_score, vacancy_demand_score, demand_score,
    low_application_score, low_view_score, weak_interest_score,
    salary_attractiveness_score, talent_shortage_signal_score
FROM {{shortage_components}}
