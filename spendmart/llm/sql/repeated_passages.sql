WITH texts AS (SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
positions AS (
    SELECT
        doc_id,
        unnest(words) AS word,
        generate_subscripts(words, 1) AS place,
        unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS passage
    FROM texts
),
repeats AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM positions
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
