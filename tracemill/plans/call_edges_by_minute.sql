-- Calls between different known services per minute, caller and callee, per run, day and searched service.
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
), flagged AS (
    SELECT *, list_filter(tags, lambda t: t.key IN ('http.status_code', 'response_flags'))[1] AS decider FROM named
), calls AS (
    SELECT c.run_id, c.day, c.searched_service, p.svc AS caller_service, c.svc AS callee_service,
           coalesce(c.start_time_us, 0) AS start_us, coalesce(c.duration_us, 0) / 1000.0 AS duration_ms,
           CASE
               WHEN c.decider IS NULL THEN 0
               WHEN c.decider.key = 'http.status_code' THEN
                   CASE WHEN regexp_full_match(regexp_replace(coalesce(c.decider.value, 'None'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                             AND TRY_CAST(regexp_replace(c.decider.value, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 0)) >= 500
                        THEN 1 ELSE 0 END
               WHEN coalesce(c.decider.value, 'None') IN ('', '-') THEN 0
               ELSE 1
           END AS error
    FROM links l
    JOIN flagged c ON l.run_id = c.run_id AND l.day = c.day AND l.searched_service = c.searched_service
                  AND l.trace_id = c.trace_id AND l.span_id = c.span_id
    JOIN named p ON l.run_id = p.run_id AND l.day = p.day AND l.searched_service = p.searched_service
                AND l.trace_id = p.trace_id AND l.parent_id = p.span_id
    WHERE p.svc <> '' AND c.svc <> '' AND p.svc <> c.svc
      AND p.raw NOT IN ('istio-ingressgateway.istio-system', 'loadgenerator', 'loadgenerator.ob', 'jaeger-all-in-one')
      AND p.svc NOT IN ('istio-ingressgateway.istio-system', 'loadgenerator', 'loadgenerator.ob', 'jaeger-all-in-one')
      AND c.raw NOT IN ('istio-ingressgateway.istio-system', 'loadgenerator', 'loadgenerator.ob', 'jaeger-all-in-one')
      AND c.svc NOT IN ('istio-ingressgateway.istio-system', 'loadgenerator', 'loadgenerator.ob', 'jaeger-all-in-one')
)
SELECT run_id, day, searched_service,
       CAST((start_us - (start_us % 60000000)) / 1000000 AS BIGINT) AS timestamp_bucket_s,
       caller_service, callee_service,
       count(*) AS call_count, CAST(sum(error) AS BIGINT) AS error_count,
       avg(duration_ms) AS latency_mean_ms, quantile_cont(duration_ms, 0.95) AS latency_p95_ms,
       max(duration_ms) AS latency_max_ms
FROM calls
GROUP BY run_id, day, searched_service, timestamp_bucket_s, caller_service, callee_service
