WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING) AS passage
    FROM words QUALIFY place + 34 <= n_words
), repeated AS (
    SELECT doc_id, place, true AS starts_repeat FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
), judged AS (
    SELECT doc_id, place, word,
        count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS removed,
        count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 35 PRECEDING AND 1 PRECEDING) > 0
            AS follows_removed
    FROM words LEFT JOIN repeated USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(word) FILTER (removed AND NOT follows_removed) AS n_repeats
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
