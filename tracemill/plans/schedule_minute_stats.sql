-- Peak step rate and the distribution of per-minute mean request rates per request series.
WITH s AS (
    SELECT dataset, coalesce(request_count, 0) AS c,
           row_number() OVER (PARTITION BY dataset ORDER BY CAST("timestamp" AS TIMESTAMPTZ), "timestamp") - 1 AS n
    FROM request_series
), steps AS (
    SELECT dataset, sum(c) / 10.0 AS rps FROM s GROUP BY dataset, n // 10
), minutes AS (
    SELECT dataset, sum(c) / 60.0 AS rate FROM s GROUP BY dataset, n // 60
)
SELECT m.dataset, 10 AS step_s, 1000 AS peak_users, p.peak_rps, count(*) AS minute_count,
       quantile_cont(rate, 0.5) AS p50, quantile_cont(rate, 0.9) AS p90, quantile_cont(rate, 0.95) AS p95,
       quantile_cont(rate, 0.99) AS p99, max(rate) AS max
FROM minutes m JOIN (SELECT dataset, max(rps) AS peak_rps FROM steps GROUP BY dataset) p ON m.dataset = p.dataset
GROUP BY m.dataset, p.peak_rps
