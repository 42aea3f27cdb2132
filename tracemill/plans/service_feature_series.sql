-- Feature values of every service in long form by feature group, on each run's latest UTC day.
WITH features AS (
    {service_minute_features}
), dated AS (
    SELECT *, CAST(make_timestamp(timestamp_bucket_s * 1000000) AS DATE) AS utc_day FROM features
), latest AS (
    SELECT d.* FROM dated d
    JOIN (SELECT run_id, max(utc_day) AS utc_day FROM dated GROUP BY run_id) m ON m.run_id = d.run_id AND m.utc_day = d.utc_day
)
SELECT run_id, service, timestamp_bucket_s, x.g AS feature_group, x.name AS "column", x.v AS value
FROM (
    SELECT run_id, service, timestamp_bucket_s, unnest([
            struct_pack(g := 'demand', name := 'service_in_rps', v := CAST(service_in_rps AS DOUBLE)),
            struct_pack(g := 'demand', name := 'service_out_rps', v := CAST(service_out_rps AS DOUBLE)),
            struct_pack(g := 'performance', name := 'service_latency_mean_ms', v := CAST(service_latency_mean_ms AS DOUBLE)),
            struct_pack(g := 'performance', name := 'service_latency_p95_ms', v := CAST(service_latency_p95_ms AS DOUBLE)),
            struct_pack(g := 'performance', name := 'service_latency_p99_ms', v := CAST(service_latency_p99_ms AS DOUBLE)),
            struct_pack(g := 'reliability', name := 'service_error_rate', v := CAST(service_error_rate AS DOUBLE)),
            struct_pack(g := 'reliability', name := 'service_timeout_rate', v := CAST(service_timeout_rate AS DOUBLE)),
            struct_pack(g := 'state', name := 'cpu_cores', v := CAST(cpu_cores AS DOUBLE)),
            struct_pack(g := 'state', name := 'memory_working_set_bytes', v := CAST(memory_working_set_bytes AS DOUBLE)),
            struct_pack(g := 'state', name := 'replica_count', v := CAST(replica_count AS DOUBLE)),
            struct_pack(g := 'state', name := 'ready_replica_count', v := CAST(ready_replica_count AS DOUBLE)),
            struct_pack(g := 'state', name := 'cpu_throttling_ratio', v := CAST(cpu_throttling_ratio AS DOUBLE)),
            struct_pack(g := 'state', name := 'active_node_count', v := CAST(active_node_count AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'upstream_total_calls', v := CAST(upstream_total_calls AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'upstream_service_count', v := CAST(upstream_service_count AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'upstream_latency_mean_ms', v := CAST(upstream_latency_mean_ms AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'upstream_latency_max_ms', v := CAST(upstream_latency_max_ms AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'downstream_total_calls', v := CAST(downstream_total_calls AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'downstream_service_count', v := CAST(downstream_service_count AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'downstream_latency_mean_ms', v := CAST(downstream_latency_mean_ms AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'downstream_latency_max_ms', v := CAST(downstream_latency_max_ms AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'top1_upstream_calls', v := CAST(top1_upstream_calls AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'top2_upstream_calls', v := CAST(top2_upstream_calls AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'top3_upstream_calls', v := CAST(top3_upstream_calls AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'top1_downstream_calls', v := CAST(top1_downstream_calls AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'top2_downstream_calls', v := CAST(top2_downstream_calls AS DOUBLE)),
            struct_pack(g := 'dependency', name := 'top3_downstream_calls', v := CAST(top3_downstream_calls AS DOUBLE))
        ]) AS x
    FROM latest
)
