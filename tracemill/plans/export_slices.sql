-- Planned export windows: one-hour metric chunks and one-minute trace slices per searched service.
WITH r AS (
    SELECT run_id,
           CAST(floor(epoch(TRY_CAST(inject_start_utc AS TIMESTAMPTZ))) AS BIGINT) - 300 AS lo,
           CAST(floor(epoch(TRY_CAST(inject_end_utc AS TIMESTAMPTZ))) AS BIGINT) + 300 AS hi
    FROM runs
    WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL
), prom AS (
    SELECT run_id, 'prom' AS source, CAST(NULL AS VARCHAR) AS service, start_s, least(start_s + 3600, hi) AS end_s
    FROM (SELECT run_id, hi, unnest(generate_series(lo, hi - 1, 3600)) AS start_s FROM r)
), slices AS (
    SELECT run_id, start_s, least(start_s + 60, hi) AS end_s
    FROM (SELECT run_id, hi, unnest(generate_series(lo, hi - 1, 60)) AS start_s FROM r)
), jaeger AS (
    SELECT run_id, 'jaeger' AS source, unnest(['storefront.ob', 'orders.ob', 'basket.ob']) AS service, start_s, end_s
    FROM slices
), pieces AS (
    SELECT * FROM prom UNION ALL SELECT * FROM jaeger
)
SELECT run_id, source, service,
       strftime(make_timestamp(start_s * 1000000), '%Y-%m-%d') AS day,
       strftime(make_timestamp(start_s * 1000000), '%Y-%m-%dT%H-%M-%SZ') || '_' ||
       strftime(make_timestamp(end_s * 1000000), '%Y-%m-%dT%H-%M-%SZ') AS "window",
       CAST(start_s AS BIGINT) AS start_s, CAST(end_s AS BIGINT) AS end_s
FROM pieces
