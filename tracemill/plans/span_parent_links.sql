-- First CHILD_OF reference of each span that names a span of the same merged trace.
WITH spans AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id, day, searched_service, trace_id, span_id
            ORDER BY "window", trace_pos, span_pos) AS rn
        FROM span_exports WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    ) WHERE rn = 1 AND span_id <> ''
), entries AS (
    SELECT run_id, day, searched_service, trace_id, "window", trace_pos,
           unnest(processes) AS p, generate_subscripts(processes, 1) AS pos
    FROM trace_exports WHERE trace_id IS NOT NULL
), procs AS (
    SELECT run_id, day, searched_service, trace_id, process_id, service_name FROM (
        SELECT run_id, day, searched_service, trace_id, p.process_id AS process_id, p.service_name AS service_name,
               row_number() OVER (
                   PARTITION BY run_id, day, searched_service, trace_id, p.process_id
                   ORDER BY "window" DESC, trace_pos DESC, pos DESC) AS rn
        FROM entries
    ) WHERE rn = 1
), named AS (
    SELECT s.run_id, s.day, s.searched_service, s.trace_id, s.span_id, s.start_time_us, s.duration_us,
           s."references" AS refs, s.tags,
           coalesce(pr.service_name, '') AS raw,
           CASE WHEN coalesce(pr.service_name, '') LIKE '%.ob'
                THEN left(pr.service_name, length(pr.service_name) - 3)
                ELSE coalesce(pr.service_name, '') END AS svc
    FROM spans s LEFT JOIN procs pr
      ON s.run_id = pr.run_id AND s.day = pr.day AND s.searched_service = pr.searched_service
     AND s.trace_id = pr.trace_id AND s.process_id = pr.process_id
), refs AS (
    SELECT run_id, day, searched_service, trace_id, span_id, r.span_id AS parent_id, pos FROM (
        SELECT run_id, day, searched_service, trace_id, span_id,
               unnest(refs) AS r, generate_subscripts(refs, 1) AS pos
        FROM named
    ) WHERE r.ref_type = 'CHILD_OF'
), links AS (
    SELECT f.run_id, f.day, f.searched_service, f.trace_id, f.span_id, arg_min(f.parent_id, f.pos) AS parent_id
    FROM refs f JOIN named p
      ON f.run_id = p.run_id AND f.day = p.day AND f.searched_service = p.searched_service
     AND f.trace_id = p.trace_id AND f.parent_id = p.span_id
    GROUP BY f.run_id, f.day, f.searched_service, f.trace_id, f.span_id
)
SELECT l.run_id, l.day, l.searched_service, l.trace_id, l.span_id, l.parent_id AS parent_span_id,
       CAST(min(f.pos) - 1 AS INTEGER) AS ref_pos
FROM links l JOIN refs f
  ON f.run_id = l.run_id AND f.day = l.day AND f.searched_service = l.searched_service
 AND f.trace_id = l.trace_id AND f.span_id = l.span_id AND f.parent_id = l.parent_id
GROUP BY l.run_id, l.day, l.searched_service, l.trace_id, l.span_id, l.parent_id
