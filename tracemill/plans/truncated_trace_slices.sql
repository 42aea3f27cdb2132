-- Traces returned per exported trace slice and whether the search limit was reached.
SELECT t.run_id, t.day, t.searched_service, t."window",
       count(*) AS returned,
       CAST(coalesce(w.trace_limit, 10000) AS INTEGER) AS trace_limit,
       count(*) >= coalesce(w.trace_limit, 10000) AS hit_limit
FROM trace_exports t
LEFT JOIN (
    SELECT run_id, "window", service, max(trace_limit) AS trace_limit
    FROM export_windows WHERE source = 'jaeger'
    GROUP BY run_id, "window", service
) w ON t.run_id = w.run_id AND t."window" = w."window" AND t.searched_service = w.service
GROUP BY t.run_id, t.day, t.searched_service, t."window", w.trace_limit
