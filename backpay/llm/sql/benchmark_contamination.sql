WITH docs AS (SELECT doc_id, {{bare_words}} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {{bare_words}} AS words FROM benchmark),
passages AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))]) AS passage
    FROM items WHERE len(words) > 0
), windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM passages)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS position
    FROM windows JOIN passages USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
