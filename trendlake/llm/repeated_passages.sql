WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
positions AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position,
           len(words) AS n_words
    FROM split
),
passages AS (
    SELECT *, sha256(string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM positions
),
judged AS (
    SELECT *, coalesce(position + 49 <= n_words
                       AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS repeats
    FROM passages
),
covered AS (
    SELECT row_id, position, word, bool_or(repeats) OVER (
        PARTITION BY row_id ORDER BY position ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_id)
GROUP BY row_id, doc_id
