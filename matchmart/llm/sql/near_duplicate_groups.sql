WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), incidence AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN incidence USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM incidence AS a JOIN incidence AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes AS a ON a.doc_id = shared.doc_id JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
), reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT links.doc_id, reached FROM links JOIN reachable ON reachable.doc_id = links.other
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
