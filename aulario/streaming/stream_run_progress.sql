-- The progress of each run once all its lines have arrived.
SELECT site_id, run_id, sum(n_lines)::BIGINT AS n_written, count(*) AS n_teachings,
    count(*) FILTER (failed) AS n_failed,
    max(flush_no) AS last_flush_no, max(written_at) AS last_written_at
FROM (
    SELECT site_id, run_id, count(*) AS n_lines, bool_and(error IS NOT NULL) AS failed,
        max(flush_no) AS flush_no, max(written_at) AS written_at
    FROM teaching_exports
    GROUP BY site_id, run_id, id_corso, source_url
)
GROUP BY site_id, run_id
