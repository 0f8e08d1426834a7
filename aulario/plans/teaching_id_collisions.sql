-- Teaching ids that stand for several pages.
SELECT id_insegnamento, min(title) AS title,
    count(DISTINCT source_url) AS n_urls,
    count(DISTINCT (site_id, id_corso)) AS n_courses,
    count(DISTINCT site_id) AS n_sites,
    count(DISTINCT contenuti) AS n_contents
FROM teaching_exports
WHERE error IS NULL
GROUP BY id_insegnamento
HAVING n_urls > 1
