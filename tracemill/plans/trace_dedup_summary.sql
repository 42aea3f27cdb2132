-- Trace and span rows read, unique and removed per run, day and searched service.
WITH t AS (
    SELECT run_id, day, searched_service,
           list_sort(list_distinct(list("window"))) AS source_windows,
           count(trace_id) AS source_trace_rows,
           count(DISTINCT trace_id) AS unique_trace_ids
    FROM trace_exports GROUP BY run_id, day, searched_service
), s AS (
    SELECT run_id, day, searched_service,
           count(*) AS source_span_rows,
           count(DISTINCT trace_id || '/' || span_id) AS unique_span_keys
    FROM span_exports WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    GROUP BY run_id, day, searched_service
)
SELECT t.run_id, t.day, t.searched_service, t.source_windows,
       t.source_trace_rows, t.unique_trace_ids,
       t.source_trace_rows - t.unique_trace_ids AS removed_duplicate_trace_rows,
       coalesce(s.source_span_rows, 0) AS source_span_rows,
       coalesce(s.unique_span_keys, 0) AS unique_span_keys,
       coalesce(s.source_span_rows, 0) - coalesce(s.unique_span_keys, 0) AS removed_duplicate_span_rows
FROM t LEFT JOIN s USING (run_id, day, searched_service)
