WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, row_number() OVER () AS serial,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), ahead AS (
    SELECT side, id, position,
           list(word) OVER (PARTITION BY serial ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT side, id, serial, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split)
), windows AS (
    SELECT id AS item_id, words FROM ahead WHERE side = 'item' AND (len(words) = 10 OR position = 1)
), candidates AS (
    SELECT id, position, words[1:size] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS size FROM windows) ON size <= len(words) WHERE side = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(position, position + len(words))) AS word FROM candidates JOIN windows USING (words))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE side = 'document'
