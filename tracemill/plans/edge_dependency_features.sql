-- Upstream (as callee) and downstream (as caller) call summaries per run, day, minute and service.
WITH edges AS (
    {call_edges_by_minute}
), bounds AS (
    SELECT run_id,
           CAST(ceil(epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 + 60 AS effective_start_s,
           CAST(ceil(epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 - 60 AS effective_end_s
    FROM runs
    WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
), trimmed AS (
    SELECT e.* FROM edges e JOIN bounds b ON e.run_id = b.run_id
    WHERE e.timestamp_bucket_s BETWEEN b.effective_start_s AND b.effective_end_s
), roles AS (
    SELECT run_id, day, timestamp_bucket_s, callee_service AS service, TRUE AS up, call_count, latency_mean_ms, latency_max_ms
    FROM trimmed
    UNION ALL
    SELECT run_id, day, timestamp_bucket_s, caller_service AS service, FALSE AS up, call_count, latency_mean_ms, latency_max_ms
    FROM trimmed
)
SELECT run_id, day, timestamp_bucket_s, service,
       CAST(coalesce(sum(call_count) FILTER (WHERE up), 0) AS DOUBLE) AS upstream_total_calls,
       CAST(count(*) FILTER (WHERE up) AS DOUBLE) AS upstream_service_count,
       coalesce(sum(call_count * latency_mean_ms) FILTER (WHERE up) / sum(call_count) FILTER (WHERE up), 0.0) AS upstream_latency_mean_ms,
       coalesce(max(latency_max_ms) FILTER (WHERE up), 0.0) AS upstream_latency_max_ms,
       CAST(coalesce(sum(call_count) FILTER (WHERE NOT up), 0) AS DOUBLE) AS downstream_total_calls,
       CAST(count(*) FILTER (WHERE NOT up) AS DOUBLE) AS downstream_service_count,
       coalesce(sum(call_count * latency_mean_ms) FILTER (WHERE NOT up) / sum(call_count) FILTER (WHERE NOT up), 0.0) AS downstream_latency_mean_ms,
       coalesce(max(latency_max_ms) FILTER (WHERE NOT up), 0.0) AS downstream_latency_max_ms,
       CAST(coalesce(list_sort(list(call_count) FILTER (WHERE up), 'DESC')[1], 0) AS DOUBLE) AS top1_upstream_calls,
       CAST(coalesce(list_sort(list(call_count) FILTER (WHERE up), 'DESC')[2], 0) AS DOUBLE) AS top2_upstream_calls,
       CAST(coalesce(list_sort(list(call_count) FILTER (WHERE up), 'DESC')[3], 0) AS DOUBLE) AS top3_upstream_calls,
       CAST(coalesce(list_sort(list(call_count) FILTER (WHERE NOT up), 'DESC')[1], 0) AS DOUBLE) AS top1_downstream_calls,
       CAST(coalesce(list_sort(list(call_count) FILTER (WHERE NOT up), 'DESC')[2], 0) AS DOUBLE) AS top2_downstream_calls,
       CAST(coalesce(list_sort(list(call_count) FILTER (WHERE NOT up), 'DESC')[3], 0) AS DOUBLE) AS top3_downstream_calls
FROM roles
GROUP BY run_id, day, timestamp_bucket_s, service
