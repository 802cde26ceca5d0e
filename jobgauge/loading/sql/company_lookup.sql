SELECT id AS company_id, label AS company_name
FROM {{numbered_labels}}
WHERE column_name = 'postedcompany_name'
