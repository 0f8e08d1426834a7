-- Each sheet row with the nearest year, department and course marker at or above it.
WITH sheet AS (SELECT DISTINCT log_id, seq, kind, val FROM marker_log)
SELECT r.log_id, r.seq, r.kind, r.val,
    y.val AS anno_immatricolazione, d.val AS dipartimento, c.val AS id_corso
FROM sheet r
ASOF LEFT JOIN (FROM sheet WHERE kind = 'year') y ON y.log_id = r.log_id AND y.seq <= r.seq
ASOF LEFT JOIN (FROM sheet WHERE kind = 'department') d ON d.log_id = r.log_id AND d.seq <= r.seq
ASOF LEFT JOIN (FROM sheet WHERE kind = 'course') c ON c.log_id = r.log_id AND c.seq <= r.seq
WHERE r.kind IN ('course', 'teaching', 'no_data')
