-- Every two documents that share a four-word shingle are compared, and links are followed to the end.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i + 1:i + 4], ' ')
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reachable WHERE reachable.doc_id = documents.doc_id) AS component_id
FROM documents
