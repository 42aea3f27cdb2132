-- Error flag of every deduplicated span from its first status or response-flag tag.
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
), flagged AS (
    SELECT *, list_filter(tags, lambda t: t.key IN ('http.status_code', 'response_flags'))[1] AS decider FROM named
)
SELECT c.run_id, c.day, c.searched_service, c.trace_id, c.span_id,
       CAST(CASE
               WHEN c.decider IS NULL THEN 0
               WHEN c.decider.key = 'http.status_code' THEN
                   CASE WHEN regexp_full_match(regexp_replace(coalesce(c.decider.value, 'None'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                             AND TRY_CAST(regexp_replace(c.decider.value, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 0)) >= 500
                        THEN 1 ELSE 0 END
               WHEN coalesce(c.decider.value, 'None') IN ('', '-') THEN 0
               ELSE 1
           END AS INTEGER) AS error
FROM flagged c
