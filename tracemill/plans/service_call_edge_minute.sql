-- Final caller-to-callee edge table per run and minute: trimmed, earliest export day kept, indexed by service.
WITH edges AS (
    {call_edges_by_minute}
), bounds AS (
    SELECT run_id,
           CAST(ceil(epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 + 60 AS effective_start_s,
           CAST(ceil(epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 - 60 AS effective_end_s
    FROM runs
    WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
), pivoted AS (
    {pivot_service_minutes}
), idx AS (
    WITH bounds AS (
        SELECT run_id,
               CAST(ceil(epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 + 60 AS effective_start_s,
               CAST(ceil(epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 - 60 AS effective_end_s
        FROM runs
        WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
    ), s AS (
        SELECT run_id, day, "window", metric, unnest(series) AS s, generate_subscripts(series, 1) AS series_pos
        FROM metric_files
    ), p AS (
        SELECT run_id, day, "window", metric, series_pos, s.labels AS labels,
               to_json(map_from_entries(list_sort(s.labels))) AS series_key,
               unnest(s.points) AS pt, generate_subscripts(s.points, 1) AS point_pos
        FROM s
    ), samples AS (
        SELECT run_id, day, metric, series_key, CAST(trunc(pt.ts) AS BIGINT) AS ts_s,
               arg_max(pt.value, struct_pack(w := "window", sp := series_pos, pp := point_pos)) AS value,
               any_value(labels) AS labels
        FROM p WHERE pt.ts IS NOT NULL
        GROUP BY run_id, day, metric, series_key, CAST(trunc(pt.ts) AS BIGINT)
    ), cells AS (
        SELECT run_id, day, metric, series_key, ts_s, value,
               coalesce(list_filter(labels, lambda e: e.key = CASE metric
                   WHEN 'service_in_rps' THEN 'destination_workload'
                   WHEN 'service_out_rps' THEN 'source_workload'
                   WHEN 'service_latency_mean_ms' THEN 'destination_workload'
                   WHEN 'service_latency_p95_ms' THEN 'destination_workload'
                   WHEN 'service_latency_p99_ms' THEN 'destination_workload'
                   WHEN 'service_error_rate' THEN 'destination_workload'
                   WHEN 'service_timeout_rate' THEN 'destination_workload'
                   WHEN 'cpu_cores' THEN 'deployment'
                   WHEN 'memory_working_set_bytes' THEN 'deployment'
                   WHEN 'replicas_spec' THEN 'deployment'
                   WHEN 'replicas_available' THEN 'deployment'
                   WHEN 'cpu_throttling_ratio' THEN 'deployment'
                   WHEN 'active_node_count' THEN 'deployment'
               END)[-1].value, '') AS raw,
               CASE metric
                   WHEN 'service_in_rps' THEN 'service_in_rps'
                   WHEN 'service_out_rps' THEN 'service_out_rps'
                   WHEN 'service_latency_mean_ms' THEN 'service_latency_mean_ms'
                   WHEN 'service_latency_p95_ms' THEN 'service_latency_p95_ms'
                   WHEN 'service_latency_p99_ms' THEN 'service_latency_p99_ms'
                   WHEN 'service_error_rate' THEN 'service_error_rate'
                   WHEN 'service_timeout_rate' THEN 'service_timeout_rate'
                   WHEN 'cpu_cores' THEN 'cpu_cores'
                   WHEN 'memory_working_set_bytes' THEN 'memory_working_set_bytes'
                   WHEN 'replicas_spec' THEN 'replica_count'
                   WHEN 'replicas_available' THEN 'ready_replica_count'
                   WHEN 'cpu_throttling_ratio' THEN 'cpu_throttling_ratio'
                   WHEN 'active_node_count' THEN 'active_node_count'
               END AS col
        FROM samples
    ), named AS (
        SELECT *, CASE WHEN suffix(raw, '.ob') THEN left(raw, length(raw) - 3) ELSE raw END AS service
        FROM cells WHERE col IS NOT NULL
    ), kept AS (
        SELECT run_id, day, (ts_s // 60) * 60 AS timestamp_bucket_s, service, col,
               arg_max(value, struct_pack(k := series_key, t := ts_s)) AS value
        FROM named
        WHERE service <> ''
          AND raw NOT IN ('istio-ingressgateway.istio-system', 'loadgenerator', 'loadgenerator.ob', 'jaeger-all-in-one')
          AND service NOT IN ('istio-ingressgateway.istio-system', 'loadgenerator', 'loadgenerator.ob', 'jaeger-all-in-one')
        GROUP BY run_id, day, (ts_s // 60) * 60, service, col
    )
    SELECT run_id, service, CAST(row_number() OVER (PARTITION BY run_id ORDER BY service) - 1 AS INTEGER) AS service_idx
    FROM (
        SELECT DISTINCT k.run_id, k.service
        FROM kept k JOIN bounds b ON k.run_id = b.run_id
        WHERE k.timestamp_bucket_s BETWEEN b.effective_start_s AND b.effective_end_s
    )
), catalog AS (
    SELECT run_id,
           CASE WHEN scenario_id IS NULL THEN 'None' ELSE trim(scenario_id) END AS scenario_id,
           status,
           epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) AS inject_start_us,
           epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) AS inject_end_us,
           workers, profile
    FROM runs
    WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
), trimmed AS (
    SELECT e.* FROM edges e JOIN bounds b ON e.run_id = b.run_id
    WHERE e.timestamp_bucket_s BETWEEN b.effective_start_s AND b.effective_end_s
), feature_days AS (
    SELECT DISTINCT p.run_id, p.day FROM pivoted p JOIN bounds b ON p.run_id = b.run_id
    WHERE p.timestamp_bucket_s BETWEEN b.effective_start_s AND b.effective_end_s
), kept AS (
    SELECT t.* FROM trimmed t JOIN feature_days f ON t.run_id = f.run_id AND t.day = f.day
), earliest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id, timestamp_bucket_s, caller_service, callee_service ORDER BY day, searched_service) AS rn
        FROM kept
    ) WHERE rn = 1
)
SELECT d.timestamp_bucket_s, d.caller_service, d.callee_service, d.error_count, d.call_count,
       d.latency_mean_ms, d.latency_p95_ms, d.latency_max_ms,
       strftime(make_timestamp(d.timestamp_bucket_s * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS timestamp_bucket_utc,
       d.run_id, c.scenario_id, d.day,
       CAST(coalesce(ci.service_idx, -1) AS INTEGER) AS caller_idx,
       CAST(coalesce(ce.service_idx, -1) AS INTEGER) AS callee_idx
FROM earliest d
LEFT JOIN catalog c ON c.run_id = d.run_id
LEFT JOIN idx ci ON ci.run_id = d.run_id AND ci.service = d.caller_service
LEFT JOIN idx ce ON ce.run_id = d.run_id AND ce.service = d.callee_service
