-- Groups of vectors with one label and a cosine of 0.93 or more, by computing every cosine.
-- The descent gives these rows when it finds every link, which its audit reports as a recall of 1.
-- Without a link between two different vectors there is no recall to measure.
WITH RECURSIVE
vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE vec_id IS NOT NULL
      AND list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
      AND list_bool_or([x <> 0 FOR x IN vector])),
cosines AS MATERIALIZED (
    SELECT a.row_no AS src, b.row_no AS dst, list_cosine_similarity(a.vector, b.vector) AS cosine,
           a.vector <> b.vector AS differs
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)),
links AS MATERIALIZED (SELECT src, dst FROM cosines WHERE src <> dst AND cosine >= 0.93),
reached AS (
    SELECT row_no, row_no AS other FROM vectors
    UNION
    SELECT row_no, dst FROM reached JOIN links ON other = src),
components AS (
    SELECT reached.row_no, min(vec_id) AS component_id
    FROM reached JOIN vectors ON other = vectors.row_no
    GROUP BY reached.row_no),
degrees AS (SELECT src AS row_no, count(*) AS n_links FROM links GROUP BY src)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept,
       (SELECT max(1::DOUBLE) FROM cosines WHERE differs AND cosine >= 0.93) AS audit_recall
FROM vectors JOIN components USING (row_no) LEFT JOIN degrees USING (row_no)
