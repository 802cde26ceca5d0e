WITH columns(column_name, kind) AS (
    VALUES
        ('metadata_jobpostid', NULL), ('title', NULL), ('postedcompany_name', NULL),
        ('employmenttypes', NULL), ('positionlevels', NULL), ('categories', NULL),
        ('minimumyearsexperience', 'whole'), ('numberofvacancies', 'whole'),
        ('salary_minimum', 'amount'), ('salary_maximum', 'amount'), ('average_salary', 'amount'),
        ('metadata_totalnumberjobapplication', 'whole'), ('metadata_totalnumberofview', 'whole'),
        ('metadata_newpostingdate', 'day'), ('metadata_originalpostingdate', 'day'),
        ('metadata_expirydate', 'day'), ('remarks', NULL)
)
SELECT
    column_name,
    (SELECT count(*) FROM jobs_raw) AS total_cells,
    (SELECT count(*) FROM jobs_raw) - count(cell) AS null_cells,
    count(cell) - count(label) AS blank_cells,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length,
    count(label) - CASE kind
        WHEN 'whole' THEN count(whole) WHEN 'amount' THEN count(amount) WHEN 'day' THEN count(day)
    END AS unreadable_cells
FROM columns
LEFT JOIN {{typed_cells}} USING (column_name)
GROUP BY column_name, kind
