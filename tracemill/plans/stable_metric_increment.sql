-- Next incremental load per run without saved cursors: from ten minutes before the newest complete minute to it.
WITH w AS (
    SELECT CAST(floor(max(ts_ms) / 1000.0 / 60) * 60 AS BIGINT) AS window_end_s FROM raw_samples
), b AS (
    SELECT greatest(CAST(floor((window_end_s - 600) / 60.0) * 60 AS BIGINT), 0) AS window_start_s, window_end_s FROM w
)
SELECT r.run_id, r.name, r.labels, r.ts_ms, r.value, b.window_start_s, b.window_end_s
FROM raw_samples r, b
WHERE b.window_end_s > 0 AND b.window_start_s < b.window_end_s
  AND r.ts_ms >= b.window_start_s * 1000 AND r.ts_ms <= b.window_end_s * 1000
