-- Process id to service name per trace over all exported copies; the last copy of each id wins.
WITH entries AS (
    SELECT run_id, day, searched_service, trace_id, "window", trace_pos,
           unnest(processes) AS p, generate_subscripts(processes, 1) AS pos
    FROM trace_exports WHERE trace_id IS NOT NULL
)
SELECT run_id, day, searched_service, trace_id, p.process_id AS process_id, p.service_name AS service_name
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, day, searched_service, trace_id, p.process_id
        ORDER BY "window" DESC, trace_pos DESC, pos DESC) AS rn
    FROM entries
) WHERE rn = 1
