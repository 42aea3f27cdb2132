-- Whole traces touching each searched service per one-minute slice of the padded run range, newest first, up to 10000.
WITH runs_ok AS (
    SELECT run_id,
           CAST(floor(epoch(TRY_CAST(inject_start_utc AS TIMESTAMPTZ))) AS BIGINT) - 300 AS lo,
           CAST(floor(epoch(TRY_CAST(inject_end_utc AS TIMESTAMPTZ))) AS BIGINT) + 300 AS hi
    FROM runs
    WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
), store AS (
    SELECT * FROM (
        SELECT s.*, row_number() OVER (
            PARTITION BY run_id, trace_id, span_id
            ORDER BY "window", trace_pos, span_pos, day, searched_service) AS rn
        FROM span_exports s WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    ) WHERE rn = 1
), entries AS (
    SELECT run_id, day, searched_service, "window", trace_pos, unnest(processes) AS p, generate_subscripts(processes, 1) AS pos
    FROM trace_exports
), procs AS (
    SELECT run_id, day, searched_service, "window", trace_pos, p.process_id AS process_id, arg_max(p.service_name, pos) AS service
    FROM entries GROUP BY run_id, day, searched_service, "window", trace_pos, p.process_id
), with_service AS (
    SELECT st.run_id, st.trace_id, st.start_time_us, pr.service
    FROM store st LEFT JOIN procs pr
      ON st.run_id = pr.run_id AND st.day = pr.day AND st.searched_service = pr.searched_service
     AND st."window" = pr."window" AND st.trace_pos = pr.trace_pos AND st.process_id = pr.process_id
), stats AS (
    SELECT run_id, trace_id, min(coalesce(start_time_us, 0)) AS trace_start_us, count(*) AS span_count
    FROM store GROUP BY run_id, trace_id
), hits AS (
    SELECT DISTINCT s.run_id, s.service,
           r.lo + 60 * ((s.start_time_us - r.lo * 1000000) // 60000000) AS slice_start_s, s.trace_id
    FROM with_service s JOIN runs_ok r ON s.run_id = r.run_id
    WHERE s.service IN ('storefront.ob', 'orders.ob', 'basket.ob') AND s.start_time_us IS NOT NULL
      AND s.start_time_us >= r.lo * 1000000 AND s.start_time_us < r.hi * 1000000
)
SELECT run_id, service, CAST(slice_start_s AS BIGINT) AS slice_start_s, trace_id, trace_start_us, span_count
FROM (
    SELECT h.*, st.trace_start_us, st.span_count,
           row_number() OVER (PARTITION BY h.run_id, h.service, h.slice_start_s ORDER BY st.trace_start_us DESC, h.trace_id DESC) AS rk
    FROM hits h JOIN stats st ON h.run_id = st.run_id AND h.trace_id = st.trace_id
) WHERE rk <= 10000
