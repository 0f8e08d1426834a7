-- Each course's set of teachings against that of its previous enrolment year.
WITH courses AS (
    SELECT DISTINCT site_id, id_corso, anno_immatricolazione, regexp_replace(
        trim(split_part(titolo_corso, ']', 1), '['),
        '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'
    ) AS code
    FROM course_exports
    WHERE titolo_corso IS NOT NULL AND anno_immatricolazione IS NOT NULL
), editions AS (
    SELECT site_id, code, anno_immatricolazione, list_distinct(list(id_insegnamento)) AS offer
    FROM courses
    LEFT JOIN (SELECT * FROM teaching_exports WHERE error IS NULL) USING (site_id, id_corso)
    GROUP BY ALL
), compared AS (
    SELECT *, lag(anno_immatricolazione) OVER course AS previous_year,
        lag(offer) OVER course AS past
    FROM editions
    WINDOW course AS (PARTITION BY site_id, code ORDER BY anno_immatricolazione)
)
SELECT site_id, code, anno_immatricolazione, previous_year,
    len(offer) - len(list_intersect(offer, past)) AS n_added,
    len(past) - len(list_intersect(offer, past)) AS n_dropped,
    len(list_intersect(offer, past)) AS n_kept
FROM compared
WHERE previous_year IS NOT NULL
