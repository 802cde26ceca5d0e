-- The dated pairs, with their month as the scope.
SELECT * REPLACE (date_trunc('month', new_posting_date)::DATE AS scope)
FROM {{category_pairs}}
WHERE new_posting_date IS NOT NULL
