-- 10-second user schedule per request series, scaled so the busiest step gets 1000 users.
WITH s AS (
    SELECT dataset, coalesce(request_count, 0) AS c,
           row_number() OVER (PARTITION BY dataset ORDER BY CAST("timestamp" AS TIMESTAMPTZ), "timestamp") - 1 AS n
    FROM request_series
), steps AS (
    SELECT dataset, (n // 10) * 10 AS t_s, sum(c) AS req_count FROM s GROUP BY dataset, (n // 10) * 10
), peaks AS (
    SELECT dataset, max(req_count / 10.0) AS peak_rps FROM steps GROUP BY dataset
)
SELECT st.dataset, CAST(st.t_s AS BIGINT) AS t_s,
       CAST(greatest(0, round_even(1000 * ((st.req_count / 10.0) / p.peak_rps), 0)) AS INTEGER) AS users,
       CAST(st.req_count AS BIGINT) AS req_count, st.req_count / 10.0 AS rps_avg
FROM steps st JOIN peaks p ON st.dataset = p.dataset
