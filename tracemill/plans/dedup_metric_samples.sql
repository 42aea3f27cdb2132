-- One value per run, day, metric, series and whole second; the last exported copy wins.
WITH s AS (
    SELECT run_id, day, "window", metric, unnest(series) AS s, generate_subscripts(series, 1) AS series_pos
    FROM metric_files
), p AS (
    SELECT run_id, day, "window", metric, series_pos,
           to_json(map_from_entries(list_sort(s.labels))) AS series_key,
           unnest(s.points) AS pt, generate_subscripts(s.points, 1) AS point_pos
    FROM s
)
SELECT run_id, day, metric, series_key, CAST(trunc(pt.ts) AS BIGINT) AS ts_s,
       arg_max(pt.value, struct_pack(w := "window", sp := series_pos, pp := point_pos)) AS value
FROM p WHERE pt.ts IS NOT NULL
GROUP BY run_id, day, metric, series_key, CAST(trunc(pt.ts) AS BIGINT)
