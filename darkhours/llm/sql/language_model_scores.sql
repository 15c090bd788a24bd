-- Each document's stupid-backoff trigram score under the counts of all other documents.
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS w3, unnest(range(len(words))) AS place FROM split
), grams AS (
    SELECT *, lag(w3) OVER in_text AS w2, lag(w3, 2) OVER in_text AS w1
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(w3) OVER (PARTITION BY w3) - count(w3) OVER (PARTITION BY w3, doc_id) AS c1,
        count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
        count(w1) OVER (PARTITION BY w1, w2, w3)
            - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, c1 = 0 AS is_unknown,
        least(place + 1, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
             WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text
             WHEN c1 > 0 THEN c1 / c0
             ELSE 1 / (c0 + 1) END AS ratio
    FROM counted
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(ratio) AS n_words,
    count(*) FILTER (is_unknown) AS n_unknown,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(ratio) + backoffs * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
