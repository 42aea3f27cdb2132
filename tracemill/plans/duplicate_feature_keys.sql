-- Rows beyond the first per key in the feature and edge tables of each run's latest UTC day.
WITH features AS (
    {service_minute_features}
), dated AS (
    SELECT *, CAST(make_timestamp(timestamp_bucket_s * 1000000) AS DATE) AS utc_day FROM features
), latest AS (
    SELECT d.* FROM dated d
    JOIN (SELECT run_id, max(utc_day) AS utc_day FROM dated GROUP BY run_id) m ON m.run_id = d.run_id AND m.utc_day = d.utc_day
), edge_table AS (
    {service_call_edge_minute}
), latest_edges AS (
    SELECT e.* FROM edge_table e
    JOIN (SELECT DISTINCT run_id, utc_day FROM latest) d
      ON d.run_id = e.run_id AND d.utc_day = CAST(make_timestamp(e.timestamp_bucket_s * 1000000) AS DATE)
), f AS (
    SELECT run_id, sum(n - 1) AS duplicates FROM (
        SELECT run_id, count(*) AS n FROM latest GROUP BY run_id, timestamp_bucket_s, service
    ) GROUP BY run_id
), e AS (
    SELECT run_id, sum(n - 1) AS duplicates FROM (
        SELECT run_id, count(*) AS n FROM latest_edges GROUP BY run_id, timestamp_bucket_s, caller_service, callee_service
    ) GROUP BY run_id
)
SELECT run_id, 'service_minute_features' AS table_name, CAST(duplicates AS BIGINT) AS duplicates FROM f
UNION ALL
SELECT r.run_id, 'service_call_edge_minute' AS table_name, CAST(coalesce(e.duplicates, 0) AS BIGINT) AS duplicates
FROM (SELECT DISTINCT run_id FROM latest) r LEFT JOIN e ON e.run_id = r.run_id
