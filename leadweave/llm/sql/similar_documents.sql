WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT *, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
        FROM places
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE place <= greatest(total - 2, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes size_a ON size_a.doc_id = a
    JOIN sizes size_b ON size_b.doc_id = b
    WHERE 100 * common >= 90 * (size_a.size + size_b.size - common)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
