-- Rows written, duplicates removed, services, minutes and time range per run with metric exports.
WITH features AS (
    {service_minute_features}
), edge_table AS (
    {service_call_edge_minute}
), catalog AS (
    SELECT run_id,
           CASE WHEN scenario_id IS NULL THEN 'None' ELSE trim(scenario_id) END AS scenario_id,
           status,
           epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) AS inject_start_us,
           epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) AS inject_end_us,
           workers, profile
    FROM runs
    WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
), pivoted AS (
    {pivot_service_minutes}
), bounds AS (
    SELECT run_id,
           CAST(ceil(epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 + 60 AS effective_start_s,
           CAST(ceil(epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 - 60 AS effective_end_s
    FROM runs
    WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
), edges AS (
    {call_edges_by_minute}
), trimmed_rows AS (
    SELECT p.run_id, count(*) AS n FROM pivoted p JOIN bounds b ON p.run_id = b.run_id
    WHERE p.timestamp_bucket_s BETWEEN b.effective_start_s AND b.effective_end_s
    GROUP BY p.run_id
), feature_days AS (
    SELECT DISTINCT p.run_id, p.day FROM pivoted p JOIN bounds b ON p.run_id = b.run_id
    WHERE p.timestamp_bucket_s BETWEEN b.effective_start_s AND b.effective_end_s
), kept_edges AS (
    SELECT e.run_id, count(*) AS n
    FROM edges e JOIN bounds b ON e.run_id = b.run_id JOIN feature_days f ON f.run_id = e.run_id AND f.day = e.day
    WHERE e.timestamp_bucket_s BETWEEN b.effective_start_s AND b.effective_end_s
    GROUP BY e.run_id
), fs AS (
    SELECT run_id, count(*) AS service_rows, count(DISTINCT service) AS service_count,
           count(DISTINCT timestamp_bucket_s) AS minute_count,
           min(timestamp_bucket_utc) AS start_time_utc, max(timestamp_bucket_utc) AS end_time_utc
    FROM features GROUP BY run_id
), es AS (
    SELECT run_id, count(*) AS edge_rows FROM edge_table GROUP BY run_id
)
SELECT c.run_id, c.scenario_id,
       coalesce(fs.service_rows, 0) AS service_rows,
       coalesce(es.edge_rows, 0) AS edge_rows,
       coalesce(t.n, 0) - coalesce(fs.service_rows, 0) AS service_duplicates_removed,
       coalesce(k.n, 0) - coalesce(es.edge_rows, 0) AS edge_duplicates_removed,
       coalesce(fs.service_count, 0) AS service_count,
       coalesce(fs.minute_count, 0) AS minute_count,
       coalesce(fs.start_time_utc, '') AS start_time_utc,
       coalesce(fs.end_time_utc, '') AS end_time_utc
FROM catalog c
LEFT JOIN fs ON fs.run_id = c.run_id
LEFT JOIN es ON es.run_id = c.run_id
LEFT JOIN trimmed_rows t ON t.run_id = c.run_id
LEFT JOIN kept_edges k ON k.run_id = c.run_id
WHERE c.run_id IN (SELECT run_id FROM metric_files)
