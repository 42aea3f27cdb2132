-- Minutes present, minutes missing between them and the longest hole per service, on each run's latest UTC day.
WITH features AS (
    {service_minute_features}
), dated AS (
    SELECT *, CAST(make_timestamp(timestamp_bucket_s * 1000000) AS DATE) AS utc_day FROM features
), latest AS (
    SELECT d.* FROM dated d
    JOIN (SELECT run_id, max(utc_day) AS utc_day FROM dated GROUP BY run_id) m ON m.run_id = d.run_id AND m.utc_day = d.utc_day
), pts AS (
    SELECT DISTINCT run_id, service, timestamp_bucket_s FROM latest
), diffs AS (
    SELECT *, timestamp_bucket_s - lag(timestamp_bucket_s) OVER (PARTITION BY run_id, service ORDER BY timestamp_bucket_s) AS d
    FROM pts
)
SELECT run_id, service, count(*) AS points,
       CAST(coalesce(sum(CASE WHEN d > 60 THEN d // 60 - 1 END), 0) AS BIGINT) AS gap_minutes,
       CAST(coalesce(max(CASE WHEN d > 60 THEN d // 60 - 1 END), 0) AS BIGINT) AS max_gap_minutes
FROM diffs GROUP BY run_id, service
