-- Attempts per host and UTC hour once all have arrived.
SELECT host, to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_attempts,
    count(*) FILTER (NOT ok) AS n_failed,
    count(*) FILTER (attempt > 0) AS n_retries,
    avg(elapsed_ms) FILTER (ok) AS mean_ms
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY ALL
