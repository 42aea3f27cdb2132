-- Mean over services of eleven features per run and minute, on each run's latest UTC day.
WITH features AS (
    {service_minute_features}
), dated AS (
    SELECT *, CAST(make_timestamp(timestamp_bucket_s * 1000000) AS DATE) AS utc_day FROM features
), latest AS (
    SELECT d.* FROM dated d
    JOIN (SELECT run_id, max(utc_day) AS utc_day FROM dated GROUP BY run_id) m ON m.run_id = d.run_id AND m.utc_day = d.utc_day
)
SELECT run_id, timestamp_bucket_s,
       avg(service_in_rps) AS service_in_rps,
       avg(service_out_rps) AS service_out_rps,
       avg(service_latency_mean_ms) AS service_latency_mean_ms,
       avg(service_latency_p95_ms) AS service_latency_p95_ms,
       avg(service_latency_p99_ms) AS service_latency_p99_ms,
       avg(cpu_cores) AS cpu_cores,
       avg(memory_working_set_bytes) AS memory_working_set_bytes,
       avg(replica_count) AS replica_count,
       avg(ready_replica_count) AS ready_replica_count,
       avg(cpu_throttling_ratio) AS cpu_throttling_ratio,
       avg(active_node_count) AS active_node_count
FROM latest GROUP BY run_id, timestamp_bucket_s
