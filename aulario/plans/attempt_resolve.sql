-- Each request's first success, or else its last attempt.
WITH numbered AS (
    SELECT *,
        row_number() OVER turns AS n_attempts,
        sum(CASE WHEN ok THEN 0 ELSE 500 * (attempt::BIGINT + 1) END) OVER turns AS backoff_ms
    FROM (SELECT DISTINCT * FROM fetch_log)
    WINDOW turns AS (PARTITION BY request_id ORDER BY started_at, attempt_id)
)
SELECT request_id, attempt_id, url, ok, page_id,
    CASE WHEN NOT ok THEN coalesce(error, 'Unknown error') END AS error,
    n_attempts, backoff_ms::BIGINT AS backoff_ms
FROM numbered
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY ok DESC, CASE WHEN ok THEN n_attempts ELSE -n_attempts END
) = 1
