-- Requested addresses that are untried or whose last attempt failed.
WITH attempts AS (
    SELECT *, row_number() OVER newest AS age, count(*) FILTER (ok) OVER newest AS successes_since
    FROM (SELECT DISTINCT split_part(url, '#', 1) AS address, * FROM fetch_log)
    WINDOW newest AS (PARTITION BY address ORDER BY started_at DESC, attempt_id DESC)
), last_attempts AS (
    SELECT *, count(*) FILTER (successes_since = 0) OVER (PARTITION BY address) AS n_failures
    FROM attempts
    QUALIFY age = 1
), requested AS (
    SELECT split_part(url, '#', 1) AS address, count(*) AS n_requests,
        count(DISTINCT id_corso) AS n_courses
    FROM teaching_requests
    GROUP BY ALL
)
SELECT address, n_requests, n_courses, coalesce(n_failures, 0) AS n_failures,
    started_at AS last_tried_at, error AS last_error
FROM requested LEFT JOIN last_attempts USING (address)
WHERE address != '' AND ok IS NOT TRUE
