-- The latest line of each course, with the latest value of every label it ever had.
WITH courses AS (
    SELECT DISTINCT ON (site_id, id_corso, dipartimento) *
    FROM course_exports ORDER BY written_at DESC, row_id DESC
), attributes AS (
    SELECT DISTINCT ON (site_id, id_corso, dipartimento, pair.label) *
    FROM (SELECT *, generate_subscripts(attrs, 1) AS pos, unnest(attrs) AS pair FROM course_exports)
    WHERE pair.label IS NOT NULL
    ORDER BY written_at DESC, row_id DESC, pos DESC
)
SELECT site_id, id_corso, dipartimento, written_at, titolo_corso, anno_immatricolazione,
    coalesce((
        SELECT list(pair ORDER BY pair.label)
        FROM attributes a
        WHERE a.site_id = c.site_id AND a.id_corso = c.id_corso
            AND a.dipartimento IS NOT DISTINCT FROM c.dipartimento
    ), []) AS attrs,
    programma_disponibile, corso_descrizione
FROM courses c
