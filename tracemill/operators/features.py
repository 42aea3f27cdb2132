"""Service-minute feature tables and the caller-to-callee edge table.

The main modelling table has one row per run, minute and service: thirteen
metric columns pivoted from the merged metric exports, UTC calendar features,
and fourteen dependency features summarised from the call edges. The edge table
has one row per run, minute, caller and callee. Both are trimmed to each run's
effective range and deduplicated across export days (the earlier day wins whole).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import epoch_to_ntz, excluded_services, floor_multiple, iso_utc, strip_namespace

# Exported metric file, the label that names its service, and the feature column it fills.
METRIC_SPECS = (
    ("service_in_rps", "destination_workload", "service_in_rps"),
    ("service_out_rps", "source_workload", "service_out_rps"),
    ("service_latency_mean_ms", "destination_workload", "service_latency_mean_ms"),
    ("service_latency_p95_ms", "destination_workload", "service_latency_p95_ms"),
    ("service_latency_p99_ms", "destination_workload", "service_latency_p99_ms"),
    ("service_error_rate", "destination_workload", "service_error_rate"),
    ("service_timeout_rate", "destination_workload", "service_timeout_rate"),
    ("cpu_cores", "deployment", "cpu_cores"),
    ("memory_working_set_bytes", "deployment", "memory_working_set_bytes"),
    ("replicas_spec", "deployment", "replica_count"),
    ("replicas_available", "deployment", "ready_replica_count"),
    ("cpu_throttling_ratio", "deployment", "cpu_throttling_ratio"),
    ("active_node_count", "deployment", "active_node_count"),
)
METRIC_COLUMNS = [c for _, _, c in METRIC_SPECS]
METRIC_SPEC_NAMES = [m for m, _, _ in METRIC_SPECS]

CALENDAR_COLUMNS = [
    "timestamp_bucket_utc",
    "hour_of_day",
    "day_of_week",
    "minute_of_day",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "is_weekend",
]

DEPENDENCY_COLUMNS = [
    "upstream_total_calls",
    "upstream_service_count",
    "upstream_latency_mean_ms",
    "upstream_latency_max_ms",
    "downstream_total_calls",
    "downstream_service_count",
    "downstream_latency_mean_ms",
    "downstream_latency_max_ms",
    "top1_upstream_calls",
    "top2_upstream_calls",
    "top3_upstream_calls",
    "top1_downstream_calls",
    "top2_downstream_calls",
    "top3_downstream_calls",
]

FEATURE_COLUMNS = (
    ["timestamp_bucket_s", "service"]
    + METRIC_COLUMNS
    + CALENDAR_COLUMNS
    + DEPENDENCY_COLUMNS
    + ["run_id", "scenario_id", "day", "service_idx"]
)

EDGE_COLUMNS = [
    "timestamp_bucket_s",
    "caller_service",
    "callee_service",
    "error_count",
    "call_count",
    "latency_mean_ms",
    "latency_p95_ms",
    "latency_max_ms",
    "timestamp_bucket_utc",
    "run_id",
    "scenario_id",
    "day",
    "caller_idx",
    "callee_idx",
]

CELL_KEY = ["run_id", "day", "timestamp_bucket_s", "service"]


def _spec_case(pick) -> Column:
    expr = None
    for spec in METRIC_SPECS:
        cond = F.col("metric") == spec[0]
        expr = F.when(cond, F.lit(pick(spec))) if expr is None else expr.when(cond, F.lit(pick(spec)))
    return expr


def text_to_double(text: str | Column) -> Column:
    """Exported value text as a double: ``NaN`` and ``+Inf`` understood, unparseable text is NaN."""
    t = F.col(text) if isinstance(text, str) else text
    v = t.try_cast("double")
    return F.when(t.isNull(), F.lit(None).cast("double")).when(v.isNull(), F.lit(float("nan"))).otherwise(v)


def zero_missing(c: Column) -> Column:
    """Missing cells and NaN become 0.0; infinities stay."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def service_label_of_metric() -> Column:
    """Name of the label that carries the service for each exported metric."""
    return _spec_case(lambda s: s[1])


def pivot_service_minutes(
    samples: DataFrame, excluded: list[str] | tuple[str, ...] | None = None, namespace: str = "ob"
) -> DataFrame:
    """One row per run, export day, minute and service with the thirteen metric columns.

    ``samples`` are merged points carrying ``label_value``, the value of the
    metric's service label (see :func:`metric_exports.flatten_points`). Within a
    cell the point with the greatest (series key, second) wins; nothing is
    averaged. Rows are hash-partitioned once by cell; the winner per (cell,
    column) and the pivot to thirteen columns both run on that partitioning
    without another shuffle, and each aggregate stays small enough for
    whole-stage codegen.
    """
    names = excluded_services(excluded)
    raw = F.coalesce(F.col("label_value"), F.lit(""))
    cells = (
        samples.where(F.col("metric").isin(*[s[0] for s in METRIC_SPECS]))
        .select(
            "run_id",
            "day",
            floor_multiple("ts_s", 60).alias("timestamp_bucket_s"),
            raw.alias("service_raw"),
            strip_namespace(raw, namespace).alias("service"),
            _spec_case(lambda s: s[2]).alias("column"),
            "series_key",
            "ts_s",
            text_to_double("value").alias("v"),
        )
        .where((F.col("service") != "") & ~F.col("service_raw").isin(*names) & ~F.col("service").isin(*names))
    )
    winners = (
        cells.repartition(*CELL_KEY)
        .groupBy(*CELL_KEY, "column")
        .agg(F.max_by("v", F.struct("series_key", "ts_s")).alias("v"))
    )
    wide = winners.groupBy(*CELL_KEY).agg(*[F.max(F.when(F.col("column") == c, F.col("v"))).alias(c) for c in METRIC_COLUMNS])
    return wide.select(*CELL_KEY, *[zero_missing(F.col(c)).alias(c) for c in METRIC_COLUMNS])


def _no_negative_zero(c: Column) -> Column:
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def calendar_columns(ts: str = "timestamp_bucket_s") -> list[Column]:
    """UTC calendar features of an epoch-second minute column."""
    t = epoch_to_ntz(ts)
    hour = F.hour(t)
    dow = F.weekday(t)
    two_pi = 2.0 * math.pi
    return [
        iso_utc(ts).alias("timestamp_bucket_utc"),
        hour.cast("int").alias("hour_of_day"),
        dow.cast("int").alias("day_of_week"),
        (hour * 60 + F.minute(t)).cast("int").alias("minute_of_day"),
        _no_negative_zero(F.sin(two_pi * hour / 24.0)).alias("hour_sin"),
        _no_negative_zero(F.cos(two_pi * hour / 24.0)).alias("hour_cos"),
        _no_negative_zero(F.sin(two_pi * dow / 7.0)).alias("dow_sin"),
        _no_negative_zero(F.cos(two_pi * dow / 7.0)).alias("dow_cos"),
        F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    ]


def calendar_features(minutes: DataFrame) -> DataFrame:
    """Calendar features for each distinct ``timestamp_bucket_s``."""
    return minutes.select("timestamp_bucket_s").distinct().select("timestamp_bucket_s", *calendar_columns())


def trim_to_bounds(df: DataFrame, bounds: DataFrame, ts: str = "timestamp_bucket_s") -> DataFrame:
    """Keep rows whose minute lies in the run's effective range, both ends included.

    The bounds table has one row per run. Spark broadcasts it while it is small, and
    splits large runs if it has to shuffle; the range test is a plain filter after the equi-join.
    """
    b = bounds.select("run_id", "effective_start_s", "effective_end_s")
    return (
        df.join(b, "run_id")
        .where(F.col(ts).between(F.col("effective_start_s"), F.col("effective_end_s")))
        .drop("effective_start_s", "effective_end_s")
    )


def service_index(trimmed_pivot: DataFrame) -> DataFrame:
    """Number each run's services from 0 in code-point order of the name.

    The window runs over the distinct services of one run, a small set.
    """
    services = trimmed_pivot.select("run_id", "service").distinct()
    w = Window.partitionBy("run_id").orderBy("service")
    return services.select("run_id", "service", (F.row_number().over(w) - 1).cast("int").alias("service_idx"))


def edge_dependency_features(trimmed_edges: DataFrame) -> DataFrame:
    """Per run, day, minute and service: upstream (as callee) and downstream (as caller) summaries.

    Each edge row is emitted once per role and both directions are aggregated
    in one pass with conditional aggregates. The neighbour count is a row count,
    and the top-3 call counts come from the (small) list of a service's edges
    in that minute.
    """
    base = ["run_id", "day", "timestamp_bucket_s"]
    vals = ["call_count", "latency_mean_ms", "latency_max_ms"]
    up = trimmed_edges.select(*base, F.col("callee_service").alias("service"), F.lit(True).alias("up"), *vals)
    down = trimmed_edges.select(*base, F.col("caller_service").alias("service"), F.lit(False).alias("up"), *vals)
    roles = up.unionByName(down)

    def side(flag: bool, name: str) -> list[Column]:
        on = F.col("up") == F.lit(flag)
        n = F.when(on, F.col("call_count").cast("double"))
        return [
            F.sum(n).alias(f"{name}_total_calls"),
            F.count(n).cast("double").alias(f"{name}_service_count"),
            F.sum(n * F.col("latency_mean_ms")).alias(f"{name}_weighted"),
            F.max(F.when(on, F.col("latency_max_ms"))).alias(f"{name}_latency_max_ms"),
            F.sort_array(F.collect_list(n), asc=False).alias(f"{name}_tops"),
        ]

    agg = roles.groupBy(*base, "service").agg(*side(True, "upstream"), *side(False, "downstream"))
    cols = []
    for name in ("upstream", "downstream"):
        total = F.col(f"{name}_total_calls")
        cols += [
            F.coalesce(total, F.lit(0.0)).alias(f"{name}_total_calls"),
            F.col(f"{name}_service_count").alias(f"{name}_service_count"),
            F.when(total > 0, F.col(f"{name}_weighted") / total).otherwise(F.lit(0.0)).alias(f"{name}_latency_mean_ms"),
            F.coalesce(F.col(f"{name}_latency_max_ms"), F.lit(0.0)).alias(f"{name}_latency_max_ms"),
        ]
    for name in ("upstream", "downstream"):
        for i in range(3):
            top = F.try_element_at(F.col(f"{name}_tops"), F.lit(i + 1))
            cols.append(F.coalesce(top, F.lit(0.0)).alias(f"top{i + 1}_{name}_calls"))
    return agg.select(*base, "service", *cols).select(*base, "service", *DEPENDENCY_COLUMNS)


def attach_dependencies(trimmed_pivot: DataFrame, deps: DataFrame) -> DataFrame:
    """Add the fourteen dependency columns to feature rows, 0.0 where a row has no edges."""
    joined = trimmed_pivot.join(deps, on=CELL_KEY, how="left")
    return joined.select(
        *trimmed_pivot.columns, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in DEPENDENCY_COLUMNS]
    )


def earliest_day(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep one whole row per ``key``: the one with the smallest ``order`` (e.g. export day).

    Implemented as ``min_by`` over a struct of all other columns, a partial
    aggregate, rather than a ranking window, so copies collapse before the shuffle.
    """
    rest = [c for c in df.columns if c not in key]
    kept = df.groupBy(*key).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("r"))
    return kept.select(*key, *[F.col("r")[c].alias(c) for c in rest]).select(*df.columns)


def service_minute_features(
    with_deps: DataFrame, catalog: DataFrame, index: DataFrame
) -> DataFrame:
    """Final feature table: one row per run, minute and service in a fixed column order."""
    dedup = earliest_day(with_deps, ["run_id", "timestamp_bucket_s", "service"], ["day"])
    scen = catalog.select("run_id", "scenario_id")
    out = dedup.select("*", *calendar_columns()).join(scen, "run_id", "left").join(index, ["run_id", "service"], "left")
    return out.select(*FEATURE_COLUMNS)


def edges_with_feature_days(trimmed_edges: DataFrame, trimmed_pivot: DataFrame) -> DataFrame:
    """Edges of a run and day that also has feature rows; other days lose their edges."""
    days = trimmed_pivot.select("run_id", "day").distinct()
    return trimmed_edges.join(days, ["run_id", "day"], "left_semi")


def service_call_edge_minute(kept_edges: DataFrame, catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Final edge table: per run, minute, caller and callee the row of the earliest day wins whole."""
    dedup = earliest_day(
        kept_edges, ["run_id", "timestamp_bucket_s", "caller_service", "callee_service"], ["day", "searched_service"]
    )
    scen = catalog.select("run_id", "scenario_id")
    caller = index.select("run_id", F.col("service").alias("caller_service"), F.col("service_idx").alias("caller_idx"))
    callee = index.select("run_id", F.col("service").alias("callee_service"), F.col("service_idx").alias("callee_idx"))
    out = (
        dedup.withColumn("timestamp_bucket_utc", iso_utc("timestamp_bucket_s"))
        .join(scen, "run_id", "left")
        .join(caller, ["run_id", "caller_service"], "left")
        .join(callee, ["run_id", "callee_service"], "left")
        .withColumn("caller_idx", F.coalesce("caller_idx", F.lit(-1)).cast("int"))
        .withColumn("callee_idx", F.coalesce("callee_idx", F.lit(-1)).cast("int"))
    )
    return out.select(*EDGE_COLUMNS)


def service_metadata(features: DataFrame) -> DataFrame:
    """Per run and service: index, first and last minute, number of active minutes."""
    return features.groupBy("run_id", "service").agg(
        F.max("service_idx").alias("service_idx"),
        F.min("timestamp_bucket_s").alias("first_seen_timestamp_bucket_s"),
        F.max("timestamp_bucket_s").alias("last_seen_timestamp_bucket_s"),
        F.count_distinct("timestamp_bucket_s").alias("total_active_minutes"),
    )


def run_metadata(features: DataFrame, app_name: str = "application", bucket_seconds: int = 60) -> DataFrame:
    """Per run and export day of the feature table: range, service count, bucket size and app name."""
    agg = features.groupBy("run_id", "day").agg(
        F.max("scenario_id").alias("scenario_id"),
        F.min("timestamp_bucket_utc").alias("start_time_utc"),
        F.max("timestamp_bucket_utc").alias("end_time_utc"),
        F.count_distinct("service").alias("service_count"),
    )
    return agg.select(
        "run_id",
        "scenario_id",
        F.lit(app_name).alias("app_name"),
        "start_time_utc",
        "end_time_utc",
        F.lit(bucket_seconds).cast("int").alias("bucket_seconds"),
        "service_count",
        "day",
    )


def ready_summary(
    catalog: DataFrame,
    metric_runs: DataFrame,
    features_before_dedup: DataFrame,
    features: DataFrame,
    edges_before_dedup: DataFrame,
    edges: DataFrame,
) -> DataFrame:
    """Per run with metric exports: rows written, duplicates removed, services, minutes, time range."""
    runs = catalog.select("run_id", "scenario_id").join(metric_runs.select("run_id").distinct(), "run_id", "left_semi")
    f = features.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("service_rows"),
        F.count_distinct("service").alias("service_count"),
        F.count_distinct("timestamp_bucket_s").alias("minute_count"),
        F.min("timestamp_bucket_utc").alias("start_time_utc"),
        F.max("timestamp_bucket_utc").alias("end_time_utc"),
    )
    fb = features_before_dedup.groupBy("run_id").agg(F.count(F.lit(1)).alias("service_rows_before"))
    e = edges.groupBy("run_id").agg(F.count(F.lit(1)).alias("edge_rows"))
    eb = edges_before_dedup.groupBy("run_id").agg(F.count(F.lit(1)).alias("edge_rows_before"))
    out = runs.join(f, "run_id", "left").join(fb, "run_id", "left").join(e, "run_id", "left").join(eb, "run_id", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "run_id",
        "scenario_id",
        F.coalesce("service_rows", z).alias("service_rows"),
        F.coalesce("edge_rows", z).alias("edge_rows"),
        (F.coalesce("service_rows_before", z) - F.coalesce("service_rows", z)).alias("service_duplicates_removed"),
        (F.coalesce("edge_rows_before", z) - F.coalesce("edge_rows", z)).alias("edge_duplicates_removed"),
        F.coalesce("service_count", z).alias("service_count"),
        F.coalesce("minute_count", z).alias("minute_count"),
        F.coalesce("start_time_utc", F.lit("")).alias("start_time_utc"),
        F.coalesce("end_time_utc", F.lit("")).alias("end_time_utc"),
    )
