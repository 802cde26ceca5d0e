-- The columns and size of the common table expression named "relation".
SELECT
    row_number() OVER ()::INTEGER AS ordinal,
    column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type)
    END AS data_type,
    (SELECT count(*) FROM relation) AS row_count
FROM (DESCRIBE SELECT * FROM relation)
