-- The latest line of each course with the latest line of each of its teachings.
WITH courses AS (
    SELECT DISTINCT ON (site_id, id_corso, dipartimento) *
    FROM course_exports ORDER BY written_at DESC, row_id DESC
), teachings AS (
    SELECT DISTINCT ON (site_id, id_corso, source_url) * REPLACE (
        CASE WHEN regexp_full_match(cfu, '[0-9]{1,9}(\.0)?') THEN split_part(cfu, '.', 1)::INT END
        AS cfu
    )
    FROM teaching_exports ORDER BY written_at DESC, row_id DESC
)
SELECT site_id, id_corso, dipartimento, source_url, titolo_corso, anno_immatricolazione,
    id_insegnamento, title, cfu, docente_titolare, error
FROM courses LEFT JOIN teachings USING (site_id, id_corso)
