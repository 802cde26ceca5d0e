SELECT 'job_posting' AS relation_name, 'table' AS kind, *
FROM (WITH relation AS (FROM job_posting) FROM {{described_relation}})
UNION ALL
SELECT 'job_category', 'table', *
FROM (WITH relation AS (FROM job_category) FROM {{described_relation}})
UNION ALL
SELECT 'category', 'table', *
FROM (WITH relation AS (FROM category) FROM {{described_relation}})
UNION ALL
SELECT 'company', 'table', *
FROM (WITH relation AS (FROM company) FROM {{described_relation}})
UNION ALL
SELECT 'employment_type', 'table', *
FROM (WITH relation AS (FROM employment_type) FROM {{described_relation}})
UNION ALL
SELECT 'position_level', 'table', *
FROM (WITH relation AS (FROM position_level) FROM {{described_relation}})
UNION ALL
SELECT 'posting_categories', 'view', *
FROM (WITH relation AS {{posting_categories}} FROM {{described_relation}})
UNION ALL
SELECT 'shortage_metrics', 'view', *
FROM (WITH relation AS {{shortage_metrics}} FROM {{described_relation}})
