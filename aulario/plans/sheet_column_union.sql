-- The labels of each sheet in the order first seen.
WITH cells AS (
    SELECT log_id, seq, kind, generate_subscripts(cells, 1) AS pos, unnest(cells) AS cell
    FROM marker_log
), columns_seen AS (
    SELECT log_id, cell.label AS label, min([seq, pos]) AS place,
        first(kind ORDER BY seq) AS first_kind,
        count(DISTINCT seq) FILTER (cell.val IS NOT NULL) AS n_filled
    FROM cells
    WHERE cell.label IS NOT NULL
    GROUP BY ALL
)
SELECT log_id, label,
    (row_number() OVER (PARTITION BY log_id ORDER BY place) - 1)::INT AS column_pos,
    first_kind, n_filled
FROM columns_seen
