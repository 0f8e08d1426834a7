-- Distinct courses and teachings, and their credits, at four grains.
WITH courses AS (
    SELECT DISTINCT ON (site_id, id_corso, dipartimento) *
    FROM course_exports ORDER BY written_at DESC, row_id DESC
), teachings AS (
    SELECT DISTINCT ON (site_id, id_corso, source_url) * REPLACE (
        CASE WHEN regexp_full_match(cfu, '[0-9]{1,9}(\.0)?') THEN split_part(cfu, '.', 1)::INT END
        AS cfu
    )
    FROM teaching_exports ORDER BY written_at DESC, row_id DESC
), members AS (
    SELECT DISTINCT grain,
        CASE WHEN grain != 'all' THEN site_id END AS site,
        CASE WHEN grain IN ('year', 'department') THEN anno_immatricolazione END AS anno,
        CASE WHEN grain = 'department' THEN dipartimento END AS department,
        site_id, id_corso, source_url, cfu, error
    FROM courses LEFT JOIN teachings USING (site_id, id_corso),
        unnest(['department', 'year', 'site', 'all']) AS grains(grain)
)
SELECT grain, site AS site_id, anno AS anno_immatricolazione, department AS dipartimento,
    count(DISTINCT (members.site_id, id_corso)) AS n_courses,
    count(source_url) - count(error) AS n_teachings,
    count(error) AS n_errors,
    coalesce(sum(cfu) FILTER (error IS NULL), 0)::BIGINT AS total_cfu
FROM members
GROUP BY grain, site, anno, department
