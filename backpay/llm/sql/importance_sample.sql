WITH words AS (
    SELECT doc_id, false AS in_target, unnest({{bare_words}}) AS word FROM documents
    UNION ALL SELECT NULL, true, unnest({{bare_words}}) FROM benchmark
), vocabulary AS (
    SELECT word, {{word_crc32 word}} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)
), counts AS (
    SELECT bucket, count(*) FILTER (in_target)::DOUBLE AS t, count(*) FILTER (NOT in_target)::DOUBLE AS s
    FROM words JOIN vocabulary USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(word) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight
    FROM documents LEFT JOIN (FROM words JOIN vocabulary USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scores AS (
    SELECT *, n_features >= 20 AS eligible,
        weight + floor(-1000 * ln(-ln(
            (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score
    FROM weights
), places AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
        10 * count(*) OVER (PARTITION BY eligible) // 100 AS n_drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND place <= n_drawn THEN place END AS rank,
    n_features AS n_words
FROM places
