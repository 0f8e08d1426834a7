-- The latest capture with markup of each URL.
SELECT url, page_id, captured_at, n_captures
FROM (
    SELECT *, count(DISTINCT page_id) OVER (PARTITION BY url) AS n_captures FROM catalog_pages
)
WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, page_id DESC) = 1
