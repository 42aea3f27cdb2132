-- Each span once per run, day, searched service, trace and span id: the first exported copy.
SELECT run_id, day, searched_service, trace_id, span_id, "window", trace_pos, span_pos, process_id,
       operation_name, start_time_us, duration_us, "references", tags
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, day, searched_service, trace_id, span_id
        ORDER BY "window", trace_pos, span_pos) AS rn
    FROM span_exports
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
) WHERE rn = 1
