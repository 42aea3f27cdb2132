-- Five minutes of features per service with three values of the minute after them; all six minutes must be present.
WITH features AS (
{service_minute_features}
), listed AS (
    SELECT run_id, scenario_id, service, timestamp_bucket_s, service_in_rps, service_latency_p95_ms, cpu_cores, [
        service_in_rps, service_out_rps, service_latency_mean_ms, service_latency_p95_ms, service_latency_p99_ms,
        service_error_rate, service_timeout_rate, cpu_cores, memory_working_set_bytes, replica_count,
        ready_replica_count, cpu_throttling_ratio, active_node_count, upstream_total_calls, upstream_service_count,
        upstream_latency_mean_ms, upstream_latency_max_ms, downstream_total_calls, downstream_service_count, downstream_latency_mean_ms,
        downstream_latency_max_ms, top1_upstream_calls, top2_upstream_calls, top3_upstream_calls, top1_downstream_calls,
        top2_downstream_calls, top3_downstream_calls
    ] AS vals
    FROM features
)
SELECT t.run_id, t.scenario_id, t.service, t.timestamp_bucket_s, [a.vals, b.vals, c.vals, d.vals, t.vals] AS history,
       n.service_in_rps AS target_in_rps, n.service_latency_p95_ms AS target_latency_p95_ms, n.cpu_cores AS target_cpu_cores
FROM listed t
JOIN listed a ON a.run_id = t.run_id AND a.service = t.service AND a.timestamp_bucket_s = t.timestamp_bucket_s - 240
JOIN listed b ON b.run_id = t.run_id AND b.service = t.service AND b.timestamp_bucket_s = t.timestamp_bucket_s - 180
JOIN listed c ON c.run_id = t.run_id AND c.service = t.service AND c.timestamp_bucket_s = t.timestamp_bucket_s - 120
JOIN listed d ON d.run_id = t.run_id AND d.service = t.service AND d.timestamp_bucket_s = t.timestamp_bucket_s - 60
JOIN listed n ON n.run_id = t.run_id AND n.service = t.service AND n.timestamp_bucket_s = t.timestamp_bucket_s + 60
