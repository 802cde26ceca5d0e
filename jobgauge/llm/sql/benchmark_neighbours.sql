-- Every document is scored for every item, by BM25 in whole numbers with k1 = 1.2 and b = 0.25.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
counts AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
postings AS (
    SELECT
        id AS doc_id, term, tf,
        count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY id) AS own_terms,
        (SELECT count(DISTINCT id) FROM counts WHERE NOT is_item) AS all_documents,
        sum(tf) OVER () AS all_terms
    FROM counts
    WHERE NOT is_item
),
scores AS (
    SELECT item.id AS item_id, doc_id, sum(
        item.tf
        * floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf
            // (1000 * p.tf + 12 * (75 + 25 * own_terms * all_documents // all_terms)))
    )::BIGINT AS score
    FROM counts item JOIN postings p USING (term)
    WHERE item.is_item
    GROUP BY ALL
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
