WITH RECURSIVE docs AS (SELECT doc_id, {{spaced_words}} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM docs WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, b FROM reached JOIN links ON member = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(member) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
