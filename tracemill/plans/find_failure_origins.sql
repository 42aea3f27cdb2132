-- Failures per minute: a failing span without a failing child, followed up to the last failing ancestor.
WITH RECURSIVE links AS (
{span_parent_links}
), flags AS (
{span_error_flags}
), names AS (
{span_service_names}
), starts AS (
{dedup_spans}
), failing AS (
    SELECT f.run_id, f.day, f.searched_service, f.trace_id, f.span_id, n.service, coalesce(s.start_time_us, 0) AS start_us, l.parent_span_id
    FROM flags f
    JOIN names n USING (run_id, day, searched_service, trace_id, span_id)
    JOIN starts s USING (run_id, day, searched_service, trace_id, span_id)
    LEFT JOIN links l USING (run_id, day, searched_service, trace_id, span_id)
    WHERE f.error = 1
), climb AS (
    SELECT run_id, day, searched_service, trace_id, span_id AS origin, service AS origin_service, start_us, service AS surfaced_service, parent_span_id, 0 AS steps
    FROM failing f
    WHERE NOT EXISTS (
        SELECT 1 FROM failing c
        WHERE c.run_id = f.run_id AND c.day = f.day AND c.searched_service = f.searched_service AND c.trace_id = f.trace_id AND c.parent_span_id = f.span_id
    )
    UNION ALL
    SELECT c.run_id, c.day, c.searched_service, c.trace_id, c.origin, c.origin_service, c.start_us, p.service, p.parent_span_id, c.steps + 1
    FROM climb c
    JOIN failing p ON p.run_id = c.run_id AND p.day = c.day AND p.searched_service = c.searched_service AND p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
    WHERE c.steps < 1000
), ends AS (
    SELECT run_id, day, searched_service, trace_id, origin, origin_service, start_us, max(steps) AS steps,
           arg_max(surfaced_service, steps) AS surfaced_service, max(CASE WHEN parent_span_id IS NULL THEN 1 ELSE 0 END) AS entry
    FROM climb GROUP BY ALL
)
SELECT run_id, day, searched_service, CAST(floor(start_us / 60000000.0) * 60 AS BIGINT) AS timestamp_bucket_s, origin_service, surfaced_service,
       count(*) AS failures, count(DISTINCT trace_id) AS traces, CAST(sum(entry) AS BIGINT) AS reached_entry
FROM ends WHERE steps < 1000
GROUP BY ALL
