-- All 1,440 minute totals of each local day (in the row's own offset), earliest 31 days per series.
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
), spine AS (
    SELECT dataset, day, unnest(range(0, 1440)) AS minute_of_day FROM days
), sums AS (
    SELECT dataset, day, minute_of_day, sum(c) AS c FROM r GROUP BY dataset, day, minute_of_day
)
SELECT sp.dataset, sp.day, CAST(sp.minute_of_day AS INTEGER) AS minute_of_day,
       CAST(coalesce(su.c, 0) AS BIGINT) AS request_count
FROM spine sp LEFT JOIN sums su
  ON su.dataset = sp.dataset AND su.day = sp.day AND su.minute_of_day = sp.minute_of_day
