-- Counts the common shingles of every two documents, and follows the links to the smallest id.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
