-- Busiest minute of each local day (earliest on a tie) and the peak over the series' kept days.
WITH r AS (
    SELECT dataset, CAST(substr("timestamp", 1, 10) AS DATE) AS day,
           CAST(substr("timestamp", 12, 2) AS INTEGER) * 60 + CAST(substr("timestamp", 15, 2) AS INTEGER) AS minute_of_day,
           coalesce(request_count, 0) AS c
    FROM request_series
), days AS (
    SELECT dataset, day FROM (
        SELECT dataset, day, row_number() OVER (PARTITION BY dataset ORDER BY day) AS k
        FROM (SELECT DISTINCT dataset, day FROM r)
    ) WHERE k <= 31
), sums AS (
    SELECT dataset, day, minute_of_day, sum(c) AS c FROM r GROUP BY dataset, day, minute_of_day
), per_day AS (
    -- Minutes without rows count 0, so a day whose sums are all 0 peaks at minute 0.
    SELECT dataset, day, max(c) AS peak_count,
           CASE WHEN max(c) = 0 THEN 0 ELSE arg_min(minute_of_day, struct_pack(neg := -c, m := minute_of_day)) END AS peak_minute
    FROM sums WHERE (dataset, day) IN (SELECT (dataset, day) FROM days)
    GROUP BY dataset, day
)
SELECT dataset, day, CAST(peak_minute AS INTEGER) AS peak_minute, CAST(peak_count AS BIGINT) AS peak_count,
       CAST(max(peak_count) OVER (PARTITION BY dataset) AS BIGINT) AS overall_peak
FROM per_day
