-- Rows, distinct label sets and repeated samples per run and metric name.
WITH per_key AS (
    SELECT run_id, name, list_sort(labels) AS label_set, ts_ms, count(*) AS n
    FROM raw_samples GROUP BY run_id, name, list_sort(labels), ts_ms
)
SELECT run_id, name, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT label_set) AS series,
       CAST(sum(n - 1) AS BIGINT) AS duplicates
FROM per_key GROUP BY run_id, name
