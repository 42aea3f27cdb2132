-- The modelling table: one row per run, minute and service with metrics, calendar and dependency features.
WITH pivoted AS (
    {pivot_service_minutes}
), bounds AS (
    SELECT run_id,
           CAST(ceil(epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 + 60 AS effective_start_s,
           CAST(ceil(epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 - 60 AS effective_end_s
    FROM runs
    WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
), deps AS (
    {edge_dependency_features}
), calendar AS (
    WITH s AS (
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
    SELECT timestamp_bucket_s,
           strftime(make_timestamp(timestamp_bucket_s * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS timestamp_bucket_utc,
           CAST(h AS INTEGER) AS hour_of_day, CAST(d AS INTEGER) AS day_of_week,
           CAST(h * 60 + mi AS INTEGER) AS minute_of_day,
           CASE WHEN sin(2 * pi() * h / 24) = 0 THEN 0.0 ELSE sin(2 * pi() * h / 24) END AS hour_sin,
           CASE WHEN cos(2 * pi() * h / 24) = 0 THEN 0.0 ELSE cos(2 * pi() * h / 24) END AS hour_cos,
           CASE WHEN sin(2 * pi() * d / 7) = 0 THEN 0.0 ELSE sin(2 * pi() * d / 7) END AS dow_sin,
           CASE WHEN cos(2 * pi() * d / 7) = 0 THEN 0.0 ELSE cos(2 * pi() * d / 7) END AS dow_cos,
           CASE WHEN d >= 5 THEN 1 ELSE 0 END AS is_weekend
    FROM (
        SELECT timestamp_bucket_s,
               hour(make_timestamp(timestamp_bucket_s * 1000000)) AS h,
               minute(make_timestamp(timestamp_bucket_s * 1000000)) AS mi,
               isodow(make_timestamp(timestamp_bucket_s * 1000000)) - 1 AS d
        FROM (SELECT DISTINCT CAST(timestamp_bucket_s AS BIGINT) AS timestamp_bucket_s FROM kept)
    )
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
    SELECT p.* FROM pivoted p JOIN bounds b ON p.run_id = b.run_id
    WHERE p.timestamp_bucket_s BETWEEN b.effective_start_s AND b.effective_end_s
), with_deps AS (
    SELECT p.*,
           coalesce(d.upstream_total_calls, 0.0) AS upstream_total_calls,
           coalesce(d.upstream_service_count, 0.0) AS upstream_service_count,
           coalesce(d.upstream_latency_mean_ms, 0.0) AS upstream_latency_mean_ms,
           coalesce(d.upstream_latency_max_ms, 0.0) AS upstream_latency_max_ms,
           coalesce(d.downstream_total_calls, 0.0) AS downstream_total_calls,
           coalesce(d.downstream_service_count, 0.0) AS downstream_service_count,
           coalesce(d.downstream_latency_mean_ms, 0.0) AS downstream_latency_mean_ms,
           coalesce(d.downstream_latency_max_ms, 0.0) AS downstream_latency_max_ms,
           coalesce(d.top1_upstream_calls, 0.0) AS top1_upstream_calls,
           coalesce(d.top2_upstream_calls, 0.0) AS top2_upstream_calls,
           coalesce(d.top3_upstream_calls, 0.0) AS top3_upstream_calls,
           coalesce(d.top1_downstream_calls, 0.0) AS top1_downstream_calls,
           coalesce(d.top2_downstream_calls, 0.0) AS top2_downstream_calls,
           coalesce(d.top3_downstream_calls, 0.0) AS top3_downstream_calls
    FROM trimmed p LEFT JOIN deps d
      ON d.run_id = p.run_id AND d.day = p.day AND d.timestamp_bucket_s = p.timestamp_bucket_s AND d.service = p.service
), earliest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, timestamp_bucket_s, service ORDER BY day) AS rn FROM with_deps
    ) WHERE rn = 1
)
SELECT f.timestamp_bucket_s, f.service,
       f.service_in_rps, f.service_out_rps, f.service_latency_mean_ms, f.service_latency_p95_ms, f.service_latency_p99_ms, f.service_error_rate, f.service_timeout_rate, f.cpu_cores, f.memory_working_set_bytes, f.replica_count, f.ready_replica_count, f.cpu_throttling_ratio, f.active_node_count,
       k.timestamp_bucket_utc, k.hour_of_day, k.day_of_week, k.minute_of_day, k.hour_sin, k.hour_cos, k.dow_sin, k.dow_cos, k.is_weekend,
       f.upstream_total_calls, f.upstream_service_count, f.upstream_latency_mean_ms, f.upstream_latency_max_ms, f.downstream_total_calls, f.downstream_service_count, f.downstream_latency_mean_ms, f.downstream_latency_max_ms, f.top1_upstream_calls, f.top2_upstream_calls, f.top3_upstream_calls, f.top1_downstream_calls, f.top2_downstream_calls, f.top3_downstream_calls,
       f.run_id, c.scenario_id, f.day, i.service_idx
FROM earliest f
LEFT JOIN calendar k ON k.timestamp_bucket_s = f.timestamp_bucket_s
LEFT JOIN catalog c ON c.run_id = f.run_id
LEFT JOIN idx i ON i.run_id = f.run_id AND i.service = f.service
