-- The outcome of each request once all attempts have arrived.
SELECT request_id,
    CASE
        WHEN bool_or(ok) THEN 'done'
        WHEN count(DISTINCT attempt_id) >= 3 THEN 'failed'
        ELSE 'pending'
    END AS outcome,
    count(DISTINCT attempt_id) AS n_attempts,
    min(started_at) FILTER (ok) AS done_at
FROM teaching_requests r LEFT JOIN fetch_log USING (request_id)
WHERE r.url != ''
GROUP BY request_id
