SELECT id AS position_level_id, label AS position_level_name
FROM {{numbered_labels}}
WHERE column_name = 'positionlevels'
