-- Profile of every numeric feature column per run on its latest UTC day: missing, zeros, min, p50, p95, max.
WITH features AS (
    {service_minute_features}
), dated AS (
    SELECT *, CAST(make_timestamp(timestamp_bucket_s * 1000000) AS DATE) AS utc_day FROM features
), latest AS (
    SELECT d.* FROM dated d
    JOIN (SELECT run_id, max(utc_day) AS utc_day FROM dated GROUP BY run_id) m ON m.run_id = d.run_id AND m.utc_day = d.utc_day
), long AS (
    SELECT run_id, x.name AS "column", x.v AS v FROM (
        SELECT run_id, unnest([
            struct_pack(name := 'timestamp_bucket_s', v := CAST(timestamp_bucket_s AS DOUBLE)),
            struct_pack(name := 'service_in_rps', v := CAST(service_in_rps AS DOUBLE)),
            struct_pack(name := 'service_out_rps', v := CAST(service_out_rps AS DOUBLE)),
            struct_pack(name := 'service_latency_mean_ms', v := CAST(service_latency_mean_ms AS DOUBLE)),
            struct_pack(name := 'service_latency_p95_ms', v := CAST(service_latency_p95_ms AS DOUBLE)),
            struct_pack(name := 'service_latency_p99_ms', v := CAST(service_latency_p99_ms AS DOUBLE)),
            struct_pack(name := 'service_error_rate', v := CAST(service_error_rate AS DOUBLE)),
            struct_pack(name := 'service_timeout_rate', v := CAST(service_timeout_rate AS DOUBLE)),
            struct_pack(name := 'cpu_cores', v := CAST(cpu_cores AS DOUBLE)),
            struct_pack(name := 'memory_working_set_bytes', v := CAST(memory_working_set_bytes AS DOUBLE)),
            struct_pack(name := 'replica_count', v := CAST(replica_count AS DOUBLE)),
            struct_pack(name := 'ready_replica_count', v := CAST(ready_replica_count AS DOUBLE)),
            struct_pack(name := 'cpu_throttling_ratio', v := CAST(cpu_throttling_ratio AS DOUBLE)),
            struct_pack(name := 'active_node_count', v := CAST(active_node_count AS DOUBLE)),
            struct_pack(name := 'hour_of_day', v := CAST(hour_of_day AS DOUBLE)),
            struct_pack(name := 'day_of_week', v := CAST(day_of_week AS DOUBLE)),
            struct_pack(name := 'minute_of_day', v := CAST(minute_of_day AS DOUBLE)),
            struct_pack(name := 'hour_sin', v := CAST(hour_sin AS DOUBLE)),
            struct_pack(name := 'hour_cos', v := CAST(hour_cos AS DOUBLE)),
            struct_pack(name := 'dow_sin', v := CAST(dow_sin AS DOUBLE)),
            struct_pack(name := 'dow_cos', v := CAST(dow_cos AS DOUBLE)),
            struct_pack(name := 'is_weekend', v := CAST(is_weekend AS DOUBLE)),
            struct_pack(name := 'upstream_total_calls', v := CAST(upstream_total_calls AS DOUBLE)),
            struct_pack(name := 'upstream_service_count', v := CAST(upstream_service_count AS DOUBLE)),
            struct_pack(name := 'upstream_latency_mean_ms', v := CAST(upstream_latency_mean_ms AS DOUBLE)),
            struct_pack(name := 'upstream_latency_max_ms', v := CAST(upstream_latency_max_ms AS DOUBLE)),
            struct_pack(name := 'downstream_total_calls', v := CAST(downstream_total_calls AS DOUBLE)),
            struct_pack(name := 'downstream_service_count', v := CAST(downstream_service_count AS DOUBLE)),
            struct_pack(name := 'downstream_latency_mean_ms', v := CAST(downstream_latency_mean_ms AS DOUBLE)),
            struct_pack(name := 'downstream_latency_max_ms', v := CAST(downstream_latency_max_ms AS DOUBLE)),
            struct_pack(name := 'top1_upstream_calls', v := CAST(top1_upstream_calls AS DOUBLE)),
            struct_pack(name := 'top2_upstream_calls', v := CAST(top2_upstream_calls AS DOUBLE)),
            struct_pack(name := 'top3_upstream_calls', v := CAST(top3_upstream_calls AS DOUBLE)),
            struct_pack(name := 'top1_downstream_calls', v := CAST(top1_downstream_calls AS DOUBLE)),
            struct_pack(name := 'top2_downstream_calls', v := CAST(top2_downstream_calls AS DOUBLE)),
            struct_pack(name := 'top3_downstream_calls', v := CAST(top3_downstream_calls AS DOUBLE)),
            struct_pack(name := 'service_idx', v := CAST(service_idx AS DOUBLE))
        ]) AS x
        FROM latest
    )
)
SELECT run_id, "column",
       count(*) FILTER (WHERE (v IS NULL OR isnan(v))) AS missing,
       count(*) FILTER (WHERE (v IS NULL OR isnan(v))) / count(*) AS missing_ratio,
       count(*) FILTER (WHERE v = 0) / count(*) AS zero_ratio,
       coalesce(min(v) FILTER (WHERE NOT (v IS NULL OR isnan(v))), CAST('NaN' AS DOUBLE)) AS min,
       coalesce(quantile_cont(v, 0.5) FILTER (WHERE NOT (v IS NULL OR isnan(v))), CAST('NaN' AS DOUBLE)) AS p50,
       coalesce(quantile_cont(v, 0.95) FILTER (WHERE NOT (v IS NULL OR isnan(v))), CAST('NaN' AS DOUBLE)) AS p95,
       coalesce(max(v) FILTER (WHERE NOT (v IS NULL OR isnan(v))), CAST('NaN' AS DOUBLE)) AS max
FROM long GROUP BY run_id, "column"
