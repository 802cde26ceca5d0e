-- The distinct labels of the three label columns, numbered by name.
SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY label) AS id
FROM {{typed_cells}}
WHERE label IS NOT NULL
  AND column_name IN ('postedcompany_name', 'employmenttypes', 'positionlevels')
GROUP BY column_name, label
