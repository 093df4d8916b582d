-- All pairs that share a shingle, and the smallest id that their links reach.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))), lambda place: array_to_string(words[place + 1:place + 5], ' ')
    )) AS shingles
    FROM texts
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY source, target, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached (doc_id, source) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, len(shingles) AS n_shingles, min(source) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
