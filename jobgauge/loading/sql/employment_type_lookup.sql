SELECT id AS employment_type_id, label AS employment_type_name
FROM {{numbered_labels}}
WHERE column_name = 'employmenttypes'
