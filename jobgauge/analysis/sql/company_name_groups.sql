-- Two keys are one edit apart if a "?" in the place of, or between, code points makes them equal.
WITH RECURSIVE keyed AS (
    SELECT
        *,
        regexp_replace(lower(company_name), '[^\pL\pN]', '', 'g') AS key,
        (SELECT count(DISTINCT job_post_id) FROM job_posting p WHERE p.company_id = c.company_id)
            AS postings
    FROM company c
), patterns AS (
    SELECT company_id, key AS pattern FROM keyed WHERE key <> ''
    UNION ALL
    SELECT company_id, left(key, n) || '?' || substr(key, n + unnest([1, 2]))
    FROM (SELECT *, unnest(range(length(key) + 1)) AS n FROM keyed WHERE length(key) >= 8)
), links AS (
    SELECT DISTINCT a.company_id, b.company_id AS other
    FROM patterns a
    JOIN patterns b USING (pattern)
), reachable(company_id, member) AS (
    SELECT company_id, company_id FROM company
    UNION
    SELECT reachable.company_id, other FROM reachable JOIN links ON links.company_id = member
)
SELECT
    company.company_id,
    company.company_name,
    keyed.company_id AS lead_company_id,
    keyed.company_name AS lead_company_name,
    count(*) OVER (PARTITION BY company.company_id) AS group_size
FROM company
JOIN reachable ON reachable.company_id = company.company_id
JOIN keyed ON keyed.company_id = member
QUALIFY row_number() OVER (
    PARTITION BY company.company_id ORDER BY postings DESC, keyed.company_name, keyed.company_id
) = 1
