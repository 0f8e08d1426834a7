-- Groups of texts that share 85% of their three-word shingles, by counting every shared shingle.
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT text_no, doc_id, len(words) AS n_words,
           generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT text_no, doc_id,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY text_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (SELECT text_no, count(*) AS n_shingles FROM shingles GROUP BY text_no),
posted AS (SELECT * FROM shingles JOIN sizes USING (text_no)),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM posted a JOIN posted b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.text_no, a.doc_id, a.n_shingles, b.text_no, b.doc_id, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (
    SELECT src AS doc_id, dst AS other FROM links
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src),
least_reached AS (SELECT doc_id, min(other) AS other FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, least(doc_id, other) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts LEFT JOIN sizes USING (text_no) LEFT JOIN least_reached USING (doc_id)
