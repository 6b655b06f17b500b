-- Every pair of documents with a common shingle is measured, and links are followed until nothing new is reached.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)),
partners AS (SELECT one AS doc_id, count(*) AS n FROM links WHERE one <> other GROUP BY one),
reached(doc_id, goal) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = goal)
SELECT doc_id, size AS n_shingles, min(goal) AS component_id, count(*) AS component_size, coalesce(n, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN partners USING (doc_id) GROUP BY ALL
