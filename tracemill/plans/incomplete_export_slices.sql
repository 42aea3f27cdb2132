-- Planned export slices whose sidecar or metric files are missing.
WITH slices AS (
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
), prom_side AS (
    SELECT DISTINCT run_id, "window" FROM export_windows WHERE source = 'prom'
), jaeger_side AS (
    SELECT DISTINCT run_id, "window", service FROM export_windows WHERE source = 'jaeger'
), present AS (
    SELECT run_id, "window", count(DISTINCT metric) AS n FROM metric_files
    WHERE metric IN ('service_in_rps', 'service_out_rps', 'service_error_5xx_rps', 'service_error_rate',
                     'service_timeout_rate', 'service_latency_mean_ms', 'service_latency_p95_ms', 'service_latency_p99_ms',
                     'cpu_cores', 'memory_working_set_bytes', 'replicas_spec', 'replicas_available', 'active_node_count',
                     'cpu_throttling_ratio')
    GROUP BY run_id, "window"
), checked AS (
    SELECT s.run_id, s.source, s.service, s.day, s."window",
           ps.run_id IS NULL AS missing_sidecar, CAST(14 - coalesce(pr.n, 0) AS INTEGER) AS missing_metrics
    FROM slices s
    LEFT JOIN prom_side ps ON ps.run_id = s.run_id AND ps."window" = s."window"
    LEFT JOIN present pr ON pr.run_id = s.run_id AND pr."window" = s."window"
    WHERE s.source = 'prom'
    UNION ALL
    SELECT s.run_id, s.source, s.service, s.day, s."window", js.run_id IS NULL AS missing_sidecar, 0 AS missing_metrics
    FROM slices s
    LEFT JOIN jaeger_side js ON js.run_id = s.run_id AND js."window" = s."window" AND js.service = s.service
    WHERE s.source = 'jaeger'
)
SELECT * FROM checked WHERE missing_sidecar OR missing_metrics > 0
