-- Teachings and credits per teacher, each page counted once and shared among its teachers.
WITH teachings AS (
    SELECT DISTINCT ON (site_id, source_url) site_id, source_url, anno_di_offerta, docente_titolare,
        CASE WHEN regexp_full_match(cfu, '[0-9]{1,9}(\.0)?') THEN split_part(cfu, '.', 1)::INT
            ELSE 0 END AS cfu
    FROM teaching_exports
    WHERE error IS NULL
    ORDER BY written_at DESC, row_id DESC
), lines AS (
    SELECT site_id, source_url,
        unnest(regexp_split_to_array(docente_titolare, '[\n\v\f\r\x1c-\x1e\x85\x{2028}\x{2029}]'))
            AS line
    FROM teachings
), names AS (
    SELECT DISTINCT site_id, source_url,
        regexp_replace(
            regexp_replace(line, '[ \t\xa0]+', ' ', 'g'),
            '^[\x1f\p{Zs}]+|[\x1f\p{Zs}]+$', '', 'g'
        ) AS teacher
    FROM lines
    WHERE teacher != ''
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, source_url) AS n_teachers
    FROM teachings LEFT JOIN names USING (site_id, source_url)
)
SELECT site_id, anno_di_offerta, teacher,
    count(*) AS n_teachings,
    count(*) FILTER (n_teachers > 1) AS n_shared,
    sum(cfu)::BIGINT AS total_cfu,
    sum(cfu / n_teachers) AS cfu_share
FROM shares
GROUP BY ALL
