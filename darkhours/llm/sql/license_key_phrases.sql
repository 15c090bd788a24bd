-- The places in each document where a key phrase stands word for word.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), named AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three,
        lead(word, 3) OVER in_text AS fourth,
        CASE WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
             WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
             WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(place) AS n_words,
    count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN named USING (doc_id)
GROUP BY doc_id
