-- The first 20 traces per partition, by first sighting, exported in two or more windows.
WITH per_trace AS (
    SELECT run_id, day, searched_service, trace_id,
           min("window" || '|' || lpad(CAST(trace_pos AS VARCHAR), 12, '0')) AS first_seen,
           list_sort(list_distinct(list("window"))) AS windows
    FROM trace_exports WHERE trace_id IS NOT NULL
    GROUP BY run_id, day, searched_service, trace_id
    HAVING count(DISTINCT "window") > 1
)
SELECT run_id, day, searched_service, trace_id, CAST(rnk AS INTEGER) AS rank, windows
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, day, searched_service ORDER BY first_seen, trace_id) AS rnk
    FROM per_trace
) WHERE rnk <= 20
