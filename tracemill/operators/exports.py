"""Planning, auditing and re-running telemetry exports.

A run's telemetry is exported in windows: one-hour metric chunks and one-minute
trace slices per searched service, over the injection range padded on both
sides. These operators plan the windows, find the ones whose files are missing
(so a stopped export redoes only those), audit sidecar coverage, select time
ranges and incremental loads of raw samples, flag trace slices that hit the
search limit, and re-run the trace search over stored spans.
"""

from __future__ import annotations

import datetime as dt
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import floor_seconds, utc_date_text, window_stamp

# The metric files every metric window must hold.
EXPORTED_METRICS = (
    "service_in_rps",
    "service_out_rps",
    "service_error_5xx_rps",
    "service_error_rate",
    "service_timeout_rate",
    "service_latency_mean_ms",
    "service_latency_p95_ms",
    "service_latency_p99_ms",
    "cpu_cores",
    "memory_working_set_bytes",
    "replicas_spec",
    "replicas_available",
    "active_node_count",
    "cpu_throttling_ratio",
)
# Services whose traces are searched, one search per slice each.
SEARCHED_SERVICES = ("storefront.ob", "orders.ob", "basket.ob")
DEFAULT_TRACE_LIMIT = 10_000


def padded_ranges(catalog: DataFrame, pad_before_s: int = 300, pad_after_s: int = 300) -> DataFrame:
    """Per run: ``lo`` and ``hi``, the injection range in whole seconds widened by the padding."""
    return catalog.select(
        "run_id",
        (floor_seconds("inject_start_us") - pad_before_s).alias("lo"),
        (floor_seconds("inject_end_us") + pad_after_s).alias("hi"),
    ).where(F.col("hi") > F.col("lo"))


def _pieces(ranges: DataFrame, size_s: int) -> DataFrame:
    start = F.explode(F.sequence(F.col("lo"), F.col("hi") - 1, F.lit(size_s).cast("long")))
    p = ranges.select("*", start.alias("start_s"))
    return p.withColumn("end_s", F.least(F.col("start_s") + size_s, F.col("hi")))


def window_name(start_s: str | Column, end_s: str | Column) -> Column:
    return F.concat(window_stamp(start_s), F.lit("_"), window_stamp(end_s))


def export_slices(
    catalog: DataFrame,
    pad_before_s: int = 300,
    pad_after_s: int = 300,
    chunk_s: int = 3600,
    slice_s: int = 60,
    services: tuple[str, ...] = SEARCHED_SERVICES,
) -> DataFrame:
    """Planned export windows: metric chunks (service null) and trace slices per searched service."""
    ranges = padded_ranges(catalog, pad_before_s, pad_after_s)
    prom = _pieces(ranges, chunk_s).select(
        "run_id", F.lit("prom").alias("source"), F.lit(None).cast("string").alias("service"), "start_s", "end_s"
    )
    jaeger = _pieces(ranges, slice_s).select(
        "run_id",
        F.lit("jaeger").alias("source"),
        F.explode(F.array(*[F.lit(s) for s in services])).alias("service"),
        "start_s",
        "end_s",
    )
    both = prom.unionByName(jaeger)
    return both.select(
        "run_id",
        "source",
        "service",
        utc_date_text("start_s").alias("day"),
        window_name("start_s", "end_s").alias("window"),
        F.col("start_s").cast("long").alias("start_s"),
        F.col("end_s").cast("long").alias("end_s"),
    )


def incomplete_export_slices(slices: DataFrame, sidecars: DataFrame, metric_files: DataFrame) -> DataFrame:
    """Planned slices that lack their sidecar or, for metric chunks, any of the fourteen metric files."""
    prom_side = (
        sidecars.where(F.col("source") == "prom").select("run_id", "window").distinct().withColumn("has_sidecar", F.lit(True))
    )
    jaeger_side = (
        sidecars.where(F.col("source") == "jaeger")
        .select("run_id", "window", "service")
        .distinct()
        .withColumn("has_sidecar", F.lit(True))
    )
    present = (
        metric_files.where(F.col("metric").isin(*EXPORTED_METRICS))
        .groupBy("run_id", "window")
        .agg(F.count_distinct("metric").alias("present"))
    )
    prom = (
        slices.where(F.col("source") == "prom")
        .join(prom_side, ["run_id", "window"], "left")
        .join(present, ["run_id", "window"], "left")
        .select(
            *slices.columns,
            F.col("has_sidecar").isNull().alias("missing_sidecar"),
            (F.lit(len(EXPORTED_METRICS)) - F.coalesce("present", F.lit(0))).cast("int").alias("missing_metrics"),
        )
    )
    jaeger = (
        slices.where(F.col("source") == "jaeger")
        .join(jaeger_side, ["run_id", "window", "service"], "left")
        .select(*slices.columns, F.col("has_sidecar").isNull().alias("missing_sidecar"), F.lit(0).alias("missing_metrics"))
    )
    out = prom.unionByName(jaeger).where(F.col("missing_sidecar") | (F.col("missing_metrics") > 0))
    return out.select("run_id", "source", "service", "day", "window", "missing_sidecar", "missing_metrics")


def export_window_coverage(sidecars: DataFrame) -> DataFrame:
    """Per run, source and service: windows, covered span, and holes between windows.

    A hole is a window starting after the largest end of all windows before it
    (ordered by start). The running maximum is a window over one run's
    sidecars, which grow with run length, not with the whole table.
    """
    key = ["run_id", "source", "service"]
    pairs = sidecars.select(*key, "start_s", "end_s").distinct()
    w = Window.partitionBy(*key).orderBy("start_s", "end_s").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = pairs.withColumn("prev_end", F.max("end_s").over(w))
    gap = F.col("prev_end").isNotNull() & (F.col("start_s") > F.col("prev_end"))
    gaps = with_prev.groupBy(*key).agg(
        F.count(F.when(gap, F.lit(1))).alias("gap_count"),
        F.coalesce(F.sum(F.when(gap, F.col("start_s") - F.col("prev_end"))), F.lit(0)).cast("long").alias("gap_seconds"),
    )
    base = sidecars.groupBy(*key).agg(
        F.count_distinct("window").alias("windows"),
        F.min("start_s").alias("first_start_s"),
        F.max("end_s").alias("last_end_s"),
    )
    j = base.join(gaps, [base[k].eqNullSafe(gaps[k]) for k in key]).select(
        *[base[k] for k in key], "windows", "first_start_s", "last_end_s", "gap_count", "gap_seconds"
    )
    return j


def _to_epoch(value: str | int | float | None) -> float | None:
    if value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    text = value.strip()
    try:
        return float(text)
    except ValueError:
        pass
    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00").replace("z", "+00:00"))
    if parsed.tzinfo is None:
        raise ValueError(f"time {value!r} carries no zone")
    return parsed.timestamp()


def resolve_time_range(
    start: str | int | float | None = None,
    end: str | int | float | None = None,
    duration_s: int | None = None,
    now_s: float | None = None,
) -> tuple[float, float]:
    """Resolve a range from both ends, one end and a duration, or a duration back from ``now_s``."""
    s, e = _to_epoch(start), _to_epoch(end)
    if s is not None and e is not None:
        pass
    elif s is not None:
        e = s + (duration_s if duration_s is not None else 1800)
    elif e is not None:
        s = e - (duration_s if duration_s is not None else 1800)
    else:
        if now_s is None:
            now_s = dt.datetime.now(dt.timezone.utc).timestamp()
        e = float(now_s)
        s = e - (duration_s if duration_s is not None else 1800)
    if s >= e:
        raise ValueError(f"start {s} is not before end {e}")
    return s, e


def select_time_range(raw: DataFrame, start_s: float, end_s: float) -> DataFrame:
    """Raw samples with ``start <= ts_ms / 1000 <= end``; the filter reaches the Parquet scan."""
    return raw.where(F.col("ts_ms").between(ceil(start_s * 1000), floor(end_s * 1000)))


def increment_windows(
    runs: DataFrame,
    now_s: float | Column,
    cursors: DataFrame | None = None,
    lag_s: int = 120,
    overlap_s: int = 60,
    bootstrap_s: int = 600,
    align_s: int = 60,
) -> DataFrame:
    """Per run: the next load window ``[start, end]`` on the ``align_s`` grid; runs with ``start >= end`` drop.

    ``now_s`` is the clock, or a column of ``runs`` where runs are replayed with clocks of their own.
    """
    now = now_s if isinstance(now_s, Column) else F.lit(float(now_s))
    r = runs.select("run_id", (F.floor((now - lag_s) / align_s) * align_s).alias("window_end_s")).distinct()
    if cursors is not None:
        r = r.join(cursors.select("run_id", "last_end_s"), "run_id", "left")
    else:
        r = r.withColumn("last_end_s", F.lit(None).cast("long"))
    raw_start = F.coalesce(F.col("last_end_s") - overlap_s, F.col("window_end_s") - bootstrap_s)
    start = F.greatest(F.floor(raw_start / align_s) * align_s, F.lit(0))
    w = r.select("run_id", start.cast("long").alias("window_start_s"), F.col("window_end_s").cast("long"))
    return w.where((F.col("window_end_s") > 0) & (F.col("window_start_s") < F.col("window_end_s")))


def stable_metric_increment(raw: DataFrame, windows: DataFrame) -> DataFrame:
    """Raw samples inside their run's load window, with the window bounds attached."""
    j = raw.join(windows, "run_id")
    keep = (F.col("ts_ms") >= F.col("window_start_s") * 1000) & (F.col("ts_ms") <= F.col("window_end_s") * 1000)
    return j.where(keep).select("run_id", "name", "labels", "ts_ms", "value", "window_start_s", "window_end_s")


def advanced_cursors(windows: DataFrame, cursors: DataFrame | None = None) -> DataFrame:
    """Cursor table after a successful load: each loaded run moves to its window end."""
    moved = windows.select("run_id", F.col("window_end_s").alias("last_end_s"))
    if cursors is None:
        return moved
    kept = cursors.select("run_id", "last_end_s").join(moved.select("run_id"), "run_id", "left_anti")
    return kept.unionByName(moved)


def truncated_trace_slices(traces: DataFrame, sidecars: DataFrame, default_limit: int = DEFAULT_TRACE_LIMIT) -> DataFrame:
    """Traces returned per exported slice, and whether the slice reached the search limit."""
    counts = traces.groupBy("run_id", "day", "searched_service", "window").agg(F.count(F.lit(1)).alias("returned"))
    limits = (
        sidecars.where(F.col("source") == "jaeger")
        .groupBy("run_id", "window", F.col("service").alias("searched_service"))
        .agg(F.max("trace_limit").alias("trace_limit"))
    )
    j = counts.join(limits, ["run_id", "window", "searched_service"], "left")
    limit = F.coalesce(F.col("trace_limit"), F.lit(default_limit)).cast("int")
    return j.select(
        "run_id", "day", "searched_service", "window", "returned",
        limit.alias("trace_limit"), (F.col("returned") >= limit).alias("hit_limit"),
    )


def stored_spans(spans: DataFrame, traces: DataFrame) -> DataFrame:
    """Each span once per run (first exported copy over all days and searched services) with its service.

    The service comes from the process table of the span's own exported copy.
    """
    copy_key = ["run_id", "day", "searched_service", "window", "trace_pos"]
    order = F.struct("window", "trace_pos", "span_pos", "day", "searched_service")
    payload = F.struct("day", "searched_service", "window", "trace_pos", "process_id", "start_time_us")
    first = (
        spans.where(F.col("trace_id").isNotNull() & F.col("span_id").isNotNull())
        .groupBy("run_id", "trace_id", "span_id")
        .agg(F.min_by(payload, order).alias("c"))
        .select("run_id", "trace_id", "span_id", "c.*")
    )
    procs = (
        traces.select(*copy_key, F.posexplode("processes").alias("pos", "p"))
        .groupBy(*copy_key, F.col("p.process_id").alias("process_id"))
        .agg(F.max_by(F.col("p.service_name"), F.col("pos")).alias("service"))
    )
    return first.join(procs, copy_key + ["process_id"], "left")


def trace_search(
    spans: DataFrame,
    traces: DataFrame,
    catalog: DataFrame,
    limit: int = DEFAULT_TRACE_LIMIT,
    services: tuple[str, ...] = SEARCHED_SERVICES,
    pad_before_s: int = 300,
    pad_after_s: int = 300,
    slice_s: int = 60,
) -> DataFrame:
    """Whole traces touching each searched service in each one-minute slice, newest first, up to ``limit``.

    A span is mapped to its slice arithmetically (an equi-join on the run's
    padded range), so no range join is needed; the top-``limit`` filter on
    ``row_number`` is applied per slice before the final shuffle.
    """
    store = stored_spans(spans, traces)
    stats = store.groupBy("run_id", "trace_id").agg(
        F.min(F.coalesce("start_time_us", F.lit(0))).alias("trace_start_us"), F.count(F.lit(1)).alias("span_count")
    )
    ranges = padded_ranges(catalog, pad_before_s, pad_after_s)
    slice_us = slice_s * 1_000_000
    rel = F.col("start_time_us") - F.col("lo") * 1_000_000
    k = F.floor(rel / slice_us)
    hits = (
        store.where(F.col("service").isin(*services) & F.col("start_time_us").isNotNull())
        .join(ranges, "run_id")
        .where((rel >= 0) & (F.col("start_time_us") < F.col("hi") * 1_000_000))
        .select("run_id", "service", (F.col("lo") + k * slice_s).cast("long").alias("slice_start_s"), "trace_id")
        .distinct()
    )
    ranked = hits.join(stats, ["run_id", "trace_id"])
    w = Window.partitionBy("run_id", "service", "slice_start_s").orderBy(F.desc("trace_start_us"), F.desc("trace_id"))
    kept = ranked.withColumn("r", F.row_number().over(w)).where(F.col("r") <= limit)
    return kept.select("run_id", "service", "slice_start_s", "trace_id", "trace_start_us", "span_count")
