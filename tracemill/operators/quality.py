"""Data-quality checks and chart data for the prepared feature and edge tables.

The checks look at one UTC day per run (the latest by default): gaps in each
service's minute series, a profile of every numeric column, negative values in
columns that must not go negative, and keys that survived deduplication twice.
The chart jobs return the long-form data behind per-service and overview charts.
All of them aggregate per run (and column or service); no step needs a whole
table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import epoch_to_ntz

NON_PROFILED = ("service", "timestamp_bucket_utc", "day", "run_id", "scenario_id")
# Name prefixes of feature columns that must never hold a negative value.
NON_NEGATIVE_PREFIXES = (
    "service_",
    "cpu_",
    "memory_",
    "replica",
    "ready_",
    "active_node",
    "upstream_",
    "downstream_",
    "top",
)

FEATURE_GROUPS = {
    "demand": ["service_in_rps", "service_out_rps"],
    "performance": ["service_latency_mean_ms", "service_latency_p95_ms", "service_latency_p99_ms"],
    "reliability": ["service_error_rate", "service_timeout_rate"],
    "state": [
        "cpu_cores",
        "memory_working_set_bytes",
        "replica_count",
        "ready_replica_count",
        "cpu_throttling_ratio",
        "active_node_count",
    ],
    "dependency": [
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
    ],
}

OVERVIEW_COLUMNS = (
    "service_in_rps",
    "service_out_rps",
    "service_latency_mean_ms",
    "service_latency_p95_ms",
    "service_latency_p99_ms",
    "cpu_cores",
    "memory_working_set_bytes",
    "replica_count",
    "ready_replica_count",
    "cpu_throttling_ratio",
    "active_node_count",
)

EDGE_KEY = ["timestamp_bucket_s", "caller_service", "callee_service"]
FEATURE_KEY = ["timestamp_bucket_s", "service"]


def utc_day(ts: str = "timestamp_bucket_s"):
    return F.to_date(epoch_to_ntz(ts))


def select_day(features: DataFrame, day: str | None = None) -> DataFrame:
    """Rows of one UTC day per run: ``day`` if given, else each run's latest day."""
    d = features.withColumn("utc_day", utc_day())
    if day is not None:
        return d.where(F.col("utc_day") == F.to_date(F.lit(day))).drop("utc_day")
    latest = d.groupBy("run_id").agg(F.max("utc_day").alias("utc_day"))
    return d.join(latest, ["run_id", "utc_day"], "left_semi").drop("utc_day")


def edges_of_selected_days(edges: DataFrame, selected: DataFrame) -> DataFrame:
    """Edge rows of the same run and UTC day as the selected feature rows."""
    days = selected.select("run_id", utc_day().alias("utc_day")).distinct()
    return edges.withColumn("utc_day", utc_day()).join(days, ["run_id", "utc_day"], "left_semi").drop("utc_day")


def service_gap_stats(rows: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Per run and service: minutes present, minutes missing between them, and the longest hole."""
    pts = rows.select("run_id", "service", "timestamp_bucket_s").distinct()
    w = Window.partitionBy("run_id", "service").orderBy("timestamp_bucket_s")
    diff = F.col("timestamp_bucket_s") - F.lag("timestamp_bucket_s").over(w)
    holes = pts.withColumn("d", diff).withColumn(
        "hole", F.when(F.col("d") > bucket_s, F.floor(F.col("d") / bucket_s) - 1)
    )
    return holes.groupBy("run_id", "service").agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("hole"), F.lit(0)).cast("long").alias("gap_minutes"),
        F.coalesce(F.max("hole"), F.lit(0)).cast("long").alias("max_gap_minutes"),
    )


def profiled_columns(df: DataFrame) -> list[str]:
    numeric = ("int", "bigint", "double", "float", "smallint", "tinyint", "decimal")
    return [n for n, t in df.dtypes if n not in NON_PROFILED and t.split("(")[0] in numeric]


def long_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``run_id, column, value`` with every listed column as a double."""
    wide = rows.select("run_id", *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(["run_id"], columns, "column", "value")


def _missing():
    return F.col("value").isNull() | F.isnan("value")


def column_quality(rows: DataFrame, approximate: bool = False) -> DataFrame:
    """Per run and numeric column: missing count and ratio, zero ratio, min, p50, p95 and max.

    Missing means null or NaN; infinity counts as a value. Exact percentiles are
    interpolated at ``q * (m - 1)`` over (value, frequency) pairs; the
    approximate variant uses ``percentile_approx`` with a rank error well
    inside one percent.
    """
    cols = profiled_columns(rows)
    lv = long_values(rows, cols)
    base = lv.groupBy("run_id", "column").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(_missing(), F.lit(1))).alias("missing"),
        F.count(F.when(F.col("value") == 0, F.lit(1))).alias("zeros"),
        F.min(F.when(~_missing(), F.col("value"))).alias("min"),
        F.max(F.when(~_missing(), F.col("value"))).alias("max"),
    )
    present = lv.where(~_missing())
    if approximate:
        pct = present.groupBy("run_id", "column").agg(
            F.percentile_approx("value", [0.5, 0.95], 10000).alias("p")
        )
    else:
        freq = present.groupBy("run_id", "column", "value").agg(F.count(F.lit(1)).alias("f"))
        pct = freq.groupBy("run_id", "column").agg(
            F.percentile(F.col("value"), F.array(F.lit(0.5), F.lit(0.95)), F.col("f")).alias("p")
        )
    j = base.join(pct, ["run_id", "column"], "left")
    nan = F.lit(float("nan"))
    return j.select(
        "run_id",
        "column",
        F.col("missing").cast("long").alias("missing"),
        (F.col("missing") / F.col("n")).alias("missing_ratio"),
        (F.col("zeros") / F.col("n")).alias("zero_ratio"),
        F.coalesce(F.col("min"), nan).alias("min"),
        F.coalesce(F.col("p")[0].cast("double"), nan).alias("p50"),
        F.coalesce(F.col("p")[1].cast("double"), nan).alias("p95"),
        F.coalesce(F.col("max"), nan).alias("max"),
    )


def negative_value_counts(rows: DataFrame) -> DataFrame:
    """Values below zero per run in columns that must not be negative; clean columns omitted."""
    cols = [c for c in profiled_columns(rows) if c.startswith(NON_NEGATIVE_PREFIXES)]
    lv = long_values(rows, cols)
    counts = lv.groupBy("run_id", "column").agg(F.count(F.when(F.col("value") < 0, F.lit(1))).alias("violations"))
    return counts.where(F.col("violations") > 0)


def duplicate_keys(rows: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Rows beyond the first of each key, per run."""
    per_key = rows.groupBy("run_id", *key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("run_id").agg(F.sum(F.col("n") - 1).cast("long").alias("duplicates")).select(
        "run_id", F.lit(table_name).alias("table_name"), "duplicates"
    )


def duplicate_feature_keys(rows: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """Leftover duplicate keys per run in the feature table and the edge table (0 when no edges)."""
    runs = rows.select("run_id").distinct()
    f = duplicate_keys(rows, FEATURE_KEY, "service_minute_features")
    e = runs.join(duplicate_keys(edge_rows, EDGE_KEY, "service_call_edge_minute").drop("table_name"), "run_id", "left")
    e = e.select("run_id", F.lit("service_call_edge_minute").alias("table_name"), F.coalesce("duplicates", F.lit(0)).cast("long").alias("duplicates"))
    return f.unionByName(e)


def service_feature_series(rows: DataFrame, services: list[str] | None = None, max_points: int = 0) -> DataFrame:
    """Long-form feature values by group for chosen services, the latest ``max_points`` minutes each."""
    r = rows if not services else rows.where(F.col("service").isin(*services))
    if max_points > 0:
        w = Window.partitionBy("run_id", "service").orderBy(F.desc("timestamp_bucket_s"))
        r = r.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= max_points).drop("rk")
    cols = [c for cs in FEATURE_GROUPS.values() for c in cs]
    group_of = F.create_map(*[x for g, cs in FEATURE_GROUPS.items() for c in cs for x in (F.lit(c), F.lit(g))])
    wide = r.select("run_id", "service", "timestamp_bucket_s", *[F.col(c).cast("double").alias(c) for c in cols])
    long = wide.unpivot(["run_id", "service", "timestamp_bucket_s"], cols, "column", "value")
    return long.select(
        "run_id", "service", "timestamp_bucket_s", group_of[F.col("column")].alias("feature_group"), "column", "value"
    )


def global_overview(rows: DataFrame) -> DataFrame:
    """Per run and minute, the unweighted mean over services of eleven features."""
    return rows.groupBy("run_id", "timestamp_bucket_s").agg(*[F.avg(c).alias(c) for c in OVERVIEW_COLUMNS])


def inspection_report(features: DataFrame, edges: DataFrame, day: str | None = None) -> DataFrame:
    """One report row per run: counts, time range, ids, duplicates, gaps, column profiles, negatives.

    Each part is aggregated per run and nested as arrays of structs, ordered
    worst first where that helps a reader (gaps, negatives).
    """
    rows = select_day(features, day)
    erows = edges_of_selected_days(edges, rows)
    head = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("service_rows"),
        F.count_distinct("service").alias("service_count"),
        F.count_distinct("timestamp_bucket_s").alias("minute_count"),
        F.min("timestamp_bucket_utc").alias("start_time_utc"),
        F.max("timestamp_bucket_utc").alias("end_time_utc"),
        F.sort_array(F.collect_set("scenario_id")).alias("scenario_ids"),
    ).withColumn("column_count", F.lit(len(features.columns)))
    ecount = erows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("edge_rows"), F.min("timestamp_bucket_utc").alias("edge_start_time_utc"),
        F.max("timestamp_bucket_utc").alias("edge_end_time_utc"),
    )
    dups = duplicate_feature_keys(rows, erows).groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("table_name", "duplicates"))).alias("duplicates")
    )
    gaps = service_gap_stats(rows).groupBy("run_id").agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("gap_minutes")).alias("neg_gap"), "service", "points", "gap_minutes", "max_gap_minutes"))
        ).alias("g")
    )
    gaps = gaps.select("run_id", F.transform("g", lambda x: x.dropFields("neg_gap")).alias("gaps"))
    prof = column_quality(rows).groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("column", "missing", "missing_ratio", "zero_ratio", "min", "p50", "p95", "max"))).alias(
            "column_profiles"
        )
    )
    neg = negative_value_counts(rows).groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("violations")).alias("k"), "column", "violations"))).alias("n")
    )
    neg = neg.select("run_id", F.transform("n", lambda x: x.dropFields("k")).alias("negative_values"))
    out = (
        head.join(ecount, "run_id", "left")
        .join(dups, "run_id", "left")
        .join(gaps, "run_id", "left")
        .join(prof, "run_id", "left")
        .join(neg, "run_id", "left")
    )
    empty_neg = F.array().cast("array<struct<column:string,violations:bigint>>")
    return out.select(
        "run_id",
        "scenario_ids",
        "service_rows",
        F.coalesce("edge_rows", F.lit(0)).cast("long").alias("edge_rows"),
        "column_count",
        "service_count",
        "minute_count",
        "start_time_utc",
        "end_time_utc",
        "duplicates",
        "gaps",
        "column_profiles",
        F.coalesce("negative_values", empty_neg).alias("negative_values"),
        F.lit(len(edges.columns)).alias("edge_column_count"),
        "edge_start_time_utc",
        "edge_end_time_utc",
    )
