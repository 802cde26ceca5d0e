-- The postings with a title, and the key under which titles are compared.
SELECT *, trim(regexp_replace(lower(title), '[\s\v]+', ' ', 'g'), ' ') AS title_key
FROM job_posting
WHERE title_key <> ''
