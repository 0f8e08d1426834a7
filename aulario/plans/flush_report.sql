-- The rows of each write, and those that the run had not written before.
WITH lines AS (
    SELECT site_id, run_id, flush_no, true AS is_course, id_corso, dipartimento AS item,
        NULL AS error
    FROM course_exports
    UNION ALL
    SELECT site_id, run_id, flush_no, false, id_corso, source_url, error FROM teaching_exports
), marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY site_id, run_id, is_course, id_corso, item ORDER BY flush_no
    ) = 1 AS is_new
    FROM lines
)
SELECT site_id, run_id, flush_no,
    count(*) FILTER (is_course) AS n_courses,
    count(*) FILTER (is_course AND is_new) AS new_courses,
    count(*) FILTER (NOT is_course) AS n_teachings,
    count(*) FILTER (NOT is_course AND is_new) AS new_teachings,
    count(error) AS n_errors
FROM marked
GROUP BY ALL
