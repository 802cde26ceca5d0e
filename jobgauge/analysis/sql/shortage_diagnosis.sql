SELECT
    category_name, demand_score, weak_interest_score, salary_attractiveness_score,
    CASE
        WHEN round(demand_score, 9) > 50 AND round(weak_interest_score, 9) > 50
        THEN if(round(salary_attractiveness_score, 9) > 50, 'skill_shortage', 'under_attractive')
        ELSE 'no_signal'
    END AS diagnosis
FROM {{shortage_components}}
