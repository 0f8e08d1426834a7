-- Per attribute label of the latest course lines: filled cells and distinct values.
WITH courses AS (
    SELECT DISTINCT ON (site_id, id_corso, dipartimento) *
    FROM course_exports ORDER BY written_at DESC, row_id DESC
), cells AS (
    SELECT DISTINCT ON (row_id, pair.label) pair.label AS label, nullif(pair.val, '') AS val
    FROM (SELECT row_id, generate_subscripts(attrs, 1) AS pos, unnest(attrs) AS pair FROM courses)
    WHERE pair.label IS NOT NULL
    ORDER BY pos DESC
)
SELECT label, count(val) AS n_filled, count(DISTINCT val) AS n_values,
    (SELECT count(*) FROM courses) AS n_rows
FROM cells
GROUP BY label
