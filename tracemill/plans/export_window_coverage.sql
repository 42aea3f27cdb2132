-- Window count, covered span and holes per run, source and searched service.
WITH pairs AS (
    SELECT DISTINCT run_id, source, service, start_s, end_s FROM export_windows
), prev AS (
    SELECT *, max(end_s) OVER (
        PARTITION BY run_id, source, service ORDER BY start_s, end_s
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM pairs
), gaps AS (
    SELECT run_id, source, service,
           count(*) FILTER (WHERE start_s > prev_end) AS gap_count,
           coalesce(sum(start_s - prev_end) FILTER (WHERE start_s > prev_end), 0) AS gap_seconds
    FROM prev GROUP BY run_id, source, service
), base AS (
    SELECT run_id, source, service, count(DISTINCT "window") AS windows,
           min(start_s) AS first_start_s, max(end_s) AS last_end_s
    FROM export_windows GROUP BY run_id, source, service
)
SELECT b.run_id, b.source, b.service, b.windows, b.first_start_s, b.last_end_s,
       g.gap_count, CAST(g.gap_seconds AS BIGINT) AS gap_seconds
FROM base b JOIN gaps g
  ON b.run_id = g.run_id AND b.source = g.source AND b.service IS NOT DISTINCT FROM g.service
