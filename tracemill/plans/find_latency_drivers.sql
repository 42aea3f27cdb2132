-- Correlation of each caller's latency with that of the services it calls, over the minutes of a run.
WITH features AS (
{service_minute_features}
), edges AS (
{service_call_edge_minute}
)
SELECT e.run_id, e.caller_service, e.callee_service, count(*) AS minutes, CAST(sum(e.call_count) AS BIGINT) AS call_count,
       sum(e.latency_mean_ms * e.call_count) / sum(e.call_count) AS callee_latency_ms, avg(f.service_latency_mean_ms) AS caller_latency_ms,
       CASE WHEN min(e.latency_mean_ms) < max(e.latency_mean_ms) AND min(f.service_latency_mean_ms) < max(f.service_latency_mean_ms)
            THEN corr(e.latency_mean_ms, f.service_latency_mean_ms) END AS correlation
FROM edges e
JOIN features f ON f.run_id = e.run_id AND f.timestamp_bucket_s = e.timestamp_bucket_s AND f.service = e.caller_service
WHERE isfinite(f.service_latency_mean_ms) AND f.service_latency_mean_ms > 0
GROUP BY e.run_id, e.caller_service, e.callee_service
