-- Files, points read, unique points kept, duplicates removed and series per run, day and metric.
WITH s AS (
    SELECT run_id, day, "window", metric, unnest(series) AS s, generate_subscripts(series, 1) AS series_pos
    FROM metric_files
), p AS (
    SELECT run_id, day, metric, to_json(map_from_entries(list_sort(s.labels))) AS series_key, unnest(s.points) AS pt
    FROM s
), pts AS (
    SELECT run_id, day, metric, series_key, CAST(trunc(pt.ts) AS BIGINT) AS ts_s FROM p WHERE pt.ts IS NOT NULL
), files AS (
    SELECT run_id, day, metric, count(*) AS source_file_count FROM metric_files GROUP BY run_id, day, metric
), windows AS (
    SELECT run_id, day, list_sort(list_distinct(list("window"))) AS source_windows FROM metric_files GROUP BY run_id, day
), src AS (
    SELECT run_id, day, metric, count(*) AS source_rows,
           count(DISTINCT series_key || '|' || CAST(ts_s AS VARCHAR)) AS unique_rows
    FROM pts GROUP BY run_id, day, metric
), series AS (
    SELECT run_id, day, metric, count(DISTINCT to_json(map_from_entries(list_sort(s.labels)))) AS series_count
    FROM s GROUP BY run_id, day, metric
)
SELECT f.run_id, f.day, f.metric, f.source_file_count,
       coalesce(src.source_rows, 0) AS source_rows, coalesce(src.unique_rows, 0) AS unique_rows,
       coalesce(src.source_rows, 0) - coalesce(src.unique_rows, 0) AS removed_duplicate_rows,
       coalesce(se.series_count, 0) AS series_count, w.source_windows
FROM files f
LEFT JOIN src ON src.run_id = f.run_id AND src.day = f.day AND src.metric = f.metric
LEFT JOIN series se ON se.run_id = f.run_id AND se.day = f.day AND se.metric = f.metric
LEFT JOIN windows w ON w.run_id = f.run_id AND w.day = f.day
