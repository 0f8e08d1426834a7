-- Teachings per course of a run, and the total so far.
WITH courses AS (
    SELECT site_id, run_id, id_corso, min(c.row_id) AS first_row,
        count(DISTINCT source_url) AS n_teachings,
        count(DISTINCT source_url) FILTER (error IS NULL) AS n_loaded
    FROM course_exports c LEFT JOIN teaching_exports USING (site_id, run_id, id_corso)
    GROUP BY ALL
)
SELECT site_id, run_id, id_corso, (row_number() OVER run)::INT AS course_no, n_teachings,
    n_teachings - n_loaded AS n_failed, (sum(n_teachings) OVER run)::BIGINT AS running_total
FROM courses
WINDOW run AS (PARTITION BY site_id, run_id ORDER BY first_row)
