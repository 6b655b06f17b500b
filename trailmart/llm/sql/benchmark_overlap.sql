-- Every window of every document, compared as text with every window of the benchmark.
WITH split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
item_windows AS (
    SELECT id, least(len(words), 10) AS width,
           unnest([array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE side = 'item' AND len(words) > 0),
document_windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM split, (SELECT DISTINCT width FROM item_windows) WHERE side = 'document'),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT d.id, i.id::VARCHAR AS item, unnest(range(start, start + d.width)) AS place
          FROM document_windows d JOIN item_windows i USING (passage))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE side = 'document'
