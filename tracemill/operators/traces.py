"""Merging exported traces and turning them into caller-to-callee calls.

Trace exports overlap: neighbouring one-minute search windows return the same
trace again, sometimes with a late span or longer durations. These operators
merge the copies (the first exported span copy wins, the last process mapping
wins), resolve each span's parent and service, flag errors from tags and
aggregate cross-service calls per minute.

All grouping keys carry ``run_id, day, searched_service`` (the export
partition) plus the trace id, so the work is shuffled by trace and no single
task ever holds more than one trace's copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import excluded_services, strip_namespace

PARTITION = ["run_id", "day", "searched_service"]
TRACE_KEY = PARTITION + ["trace_id"]
SPAN_KEY = TRACE_KEY + ["span_id"]

SPAN_COLUMNS = [
    "run_id",
    "day",
    "searched_service",
    "trace_id",
    "span_id",
    "window",
    "trace_pos",
    "span_pos",
    "process_id",
    "operation_name",
    "start_time_us",
    "duration_us",
    "references",
    "tags",
]

STATUS_TAG = "http.status_code"
FLAGS_TAG = "response_flags"
# Response flags that do not mark a failed request.
CLEAN_FLAGS = ("", "-")


def _export_order() -> Column:
    """Order of copies: window name, then position of the trace, then of the span."""
    return F.struct("window", "trace_pos", "span_pos")


def dedup_spans(spans: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One span per run, day, searched service, trace id and span id; the first copy wins.

    Copies are ordered by window name, trace position and span position; the
    winner is taken whole (or the ``payload`` columns a caller needs, so the
    scan reads no others). ``min_by`` is a partial aggregate, so copies are
    reduced map-side before the shuffle by span key. Idempotent.
    """
    if payload is None:
        payload = [c for c in SPAN_COLUMNS if c not in SPAN_KEY]
    kept = (
        spans.where(F.col("trace_id").isNotNull() & F.col("span_id").isNotNull())
        .groupBy(*SPAN_KEY)
        .agg(F.min_by(F.struct(*payload), _export_order()).alias("s"))
    )
    return kept.select(*SPAN_KEY, *[F.col("s")[c].alias(c) for c in payload])


def merged_trace_processes(traces: DataFrame) -> DataFrame:
    """Union of the process tables of all copies of a trace; the last copy of each id wins."""
    entries = traces.where(F.col("trace_id").isNotNull()).select(
        *TRACE_KEY, "window", "trace_pos", F.posexplode("processes").alias("pos", "p")
    )
    return (
        entries.groupBy(*TRACE_KEY, F.col("p.process_id").alias("process_id"))
        .agg(F.max_by(F.col("p.service_name"), F.struct("window", "trace_pos", "pos")).alias("service_name"))
    )


def merged_trace_warnings(traces: DataFrame) -> DataFrame:
    """Warnings of all copies of a trace: the first copy's list as is, then unseen ones in order.

    The copies of one trace are few (one per overlapping window), so they are
    gathered per trace and merged with array functions.
    """
    copies = traces.where(F.col("trace_id").isNotNull()).select(
        *TRACE_KEY,
        F.struct("window", "trace_pos", F.coalesce("warnings", F.array().cast("array<string>")).alias("w")).alias("c"),
    )
    merged = copies.groupBy(*TRACE_KEY).agg(F.array_sort(F.collect_list("c")).alias("cs"))
    first = F.col("cs")[0]["w"]
    rest = F.flatten(F.transform(F.slice("cs", 2, F.greatest(F.size("cs") - 1, F.lit(0))), lambda c: c["w"]))
    return merged.select(*TRACE_KEY, F.concat(first, F.array_except(rest, first)).alias("warnings"))


def named_spans(spans: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Deduplicated spans that carry a non-empty id: the spans that can call or be called."""
    return dedup_spans(spans, payload).where(F.col("span_id") != "")


def span_service_names(spans: DataFrame, traces: DataFrame, namespace: str = "ob") -> DataFrame:
    """Service of each deduplicated span, raw and with one trailing ``.<namespace>`` removed.

    The span's process id is looked up in the merged process table of its trace;
    an unknown or null process, or a null name, gives ``''``.
    """
    named = with_services(named_spans(spans), merged_trace_processes(traces), namespace)
    return named.select(*SPAN_KEY, "service_raw", "service")


def with_services(named: DataFrame, procs: DataFrame, namespace: str) -> DataFrame:
    """Add ``service_raw`` and ``service`` to span rows from their trace's merged processes."""
    joined = named.join(procs, on=TRACE_KEY + ["process_id"], how="left")
    raw = F.coalesce(F.col("service_name"), F.lit(""))
    return joined.withColumn("service_raw", raw).withColumn("service", strip_namespace(raw, namespace)).drop(
        "service_name"
    )


def span_parent_links(spans: DataFrame, named: DataFrame | None = None) -> DataFrame:
    """Parent of each span: its first ``CHILD_OF`` reference that names a span of the same trace.

    References are exploded with their position, kept only when the referenced
    span exists (an equi-join on the span key), and the smallest position wins.
    Roots and orphans get no row; the reference's own trace id is not used.
    """
    s = named if named is not None else named_spans(spans)
    refs = s.select(*SPAN_KEY, F.posexplode("references").alias("ref_pos", "r")).where(
        F.col("r.ref_type") == "CHILD_OF"
    )
    refs = refs.select(*SPAN_KEY, "ref_pos", F.col("r.span_id").alias("parent_span_id"))
    present = s.select(*TRACE_KEY, F.col("span_id").alias("parent_span_id"))
    resolved = refs.join(present, on=TRACE_KEY + ["parent_span_id"], how="inner")
    best = resolved.groupBy(*SPAN_KEY).agg(F.min_by(F.struct("parent_span_id", "ref_pos"), F.col("ref_pos")).alias("b"))
    return best.select(*SPAN_KEY, F.col("b.parent_span_id").alias("parent_span_id"), F.col("b.ref_pos").cast("int").alias("ref_pos"))


def error_flag(tags: str | Column) -> Column:
    """1 when the first status or response-flag tag marks a failure, else 0.

    A status is a failure when the trimmed value is a whole decimal integer of
    at least 500 (``503.0`` is not). Flags fail unless empty or ``-``. A null
    tag value reads as the text ``None``.
    """
    t = F.col(tags) if isinstance(tags, str) else tags
    decider = F.try_element_at(F.filter(t, lambda e: e["key"].isin(STATUS_TAG, FLAGS_TAG)), F.lit(1))
    value = F.coalesce(decider["value"], F.lit("None"))
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    status_error = trimmed.rlike(r"^[+-]?[0-9]+$") & (trimmed.try_cast("decimal(38,0)") >= 500)
    flag_error = ~value.isin(*CLEAN_FLAGS)
    err = (
        F.when(decider.isNull(), F.lit(False))
        .when(decider["key"] == STATUS_TAG, F.coalesce(status_error, F.lit(False)))
        .otherwise(flag_error)
    )
    return err.cast("int")


def span_error_flags(spans: DataFrame, named: DataFrame | None = None) -> DataFrame:
    s = named if named is not None else named_spans(spans)
    return s.select(*SPAN_KEY, error_flag("tags").alias("error"))


def trace_process_maps(traces: DataFrame) -> DataFrame:
    """Per trace, its merged process table as a map from process id to service name.

    Copies are repartitioned by trace once; merging the entries and building
    the map then run on that partitioning.
    """
    procs = merged_trace_processes(traces.repartition(*TRACE_KEY)).where(F.col("process_id").isNotNull())
    return procs.groupBy(*TRACE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("process_id", "service_name"))).alias("processes")
    )


def cross_service_calls(
    spans: DataFrame,
    traces: DataFrame,
    excluded: list[str] | tuple[str, ...] | None = None,
    namespace: str = "ob",
) -> DataFrame:
    """Parent-child span pairs between two different known services.

    Spans are deduplicated (a partial aggregate by span key), then shuffled
    once by trace together with the trace's merged process map. Within each
    trace the parent is resolved first -- the first ``CHILD_OF`` reference
    naming a span of the trace -- and only then are pairs filtered, so an
    excluded or same-service parent drops the span and no grandparent is
    tried. Time and latency are the child's. A trace's spans are held together
    while it is resolved, which is bounded by the size of one trace.
    """
    names = excluded_services(excluded)
    needed = ["window", "trace_pos", "span_pos", "process_id", "start_time_us", "duration_us", "references", "tags"]
    s = named_spans(spans, needed).repartition(*TRACE_KEY)
    joined = s.join(trace_process_maps(traces), TRACE_KEY, "left")
    raw = F.coalesce(F.try_element_at(F.col("processes"), F.col("process_id")), F.lit(""))
    facts = joined.select(
        *TRACE_KEY,
        F.struct(
            F.col("span_id").alias("span_id"),
            raw.alias("raw"),
            strip_namespace(raw, namespace).alias("svc"),
            F.col("references").alias("refs"),
            F.coalesce("start_time_us", F.lit(0)).cast("long").alias("start_time_us"),
            (F.coalesce("duration_us", F.lit(0)).cast("double") / 1000.0).alias("duration_ms"),
            error_flag("tags").alias("error"),
        ).alias("f"),
    )
    per_trace = facts.groupBy(*TRACE_KEY).agg(F.collect_list("f").alias("spans"))
    by_id = F.map_from_entries(F.transform("spans", lambda x: F.struct(x["span_id"], F.struct(x["raw"], x["svc"]))))
    per_trace = per_trace.select(*TRACE_KEY, "spans", by_id.alias("by_id"))

    def with_parent(x: Column) -> Column:
        resolving = F.filter(
            F.coalesce(x["refs"], F.array().cast(spans.schema["references"].dataType)),
            lambda r: (r["ref_type"] == "CHILD_OF") & F.map_contains_key(F.col("by_id"), F.coalesce(r["span_id"], F.lit(""))),
        )
        parent_id = F.try_element_at(resolving, F.lit(1))["span_id"]
        parent = F.try_element_at(F.col("by_id"), parent_id)
        return F.struct(
            x["span_id"].alias("span_id"),
            parent["raw"].alias("caller_raw"),
            parent["svc"].alias("caller_service"),
            x["raw"].alias("callee_raw"),
            x["svc"].alias("callee_service"),
            parent_id.alias("parent_span_id"),
            x["start_time_us"].alias("start_time_us"),
            x["duration_ms"].alias("duration_ms"),
            x["error"].alias("error"),
        )

    pairs = per_trace.select(*TRACE_KEY, F.inline(F.transform("spans", with_parent)))
    keep = (
        F.col("parent_span_id").isNotNull()
        & (F.col("caller_service") != "")
        & (F.col("callee_service") != "")
        & ~F.col("caller_raw").isin(*names)
        & ~F.col("caller_service").isin(*names)
        & ~F.col("callee_raw").isin(*names)
        & ~F.col("callee_service").isin(*names)
        & (F.col("caller_service") != F.col("callee_service"))
    )
    return pairs.where(keep).select(
        *SPAN_KEY, "caller_service", "callee_service", "start_time_us", "duration_ms", "error"
    )


def minute_of_micros(us: str | Column) -> Column:
    """Start of the UTC minute holding an epoch-microsecond instant, in epoch seconds."""
    c = F.col(us) if isinstance(us, str) else us
    return ((c - F.pmod(c, F.lit(60_000_000))) / F.lit(1_000_000)).cast("long")


def service_own_time_minute(spans: DataFrame, traces: DataFrame, namespace: str = "ob") -> DataFrame:
    """Traced time per minute and service, in total and without the time spent waiting for called spans.

    What several children cover counts once, and only within their parent. Spans without a start or a
    duration are left out; negative durations count as 0. Children are summed up in order of their
    start with a running latest end, so no span's children are collected.
    """
    payload = ["window", "trace_pos", "span_pos", "process_id", "start_time_us", "duration_us", "references"]
    named = named_spans(spans, payload)
    timed = named.where(F.col("start_time_us").isNotNull() & F.col("duration_us").isNotNull())
    timed = timed.withColumn("duration_us", F.greatest("duration_us", F.lit(0)))
    bounds = timed.select(*SPAN_KEY, F.col("start_time_us").alias("start"), (F.col("start_time_us") + F.col("duration_us")).alias("end"))

    parent_key = [*TRACE_KEY, "parent_span_id"]
    children = bounds.join(span_parent_links(spans, named), SPAN_KEY).select(*parent_key, "start", "end")
    parents = bounds.select(*TRACE_KEY, F.col("span_id").alias("parent_span_id"), F.col("start").alias("low"), F.col("end").alias("high"))
    inside = children.join(parents, parent_key).select(
        *parent_key, F.greatest("start", "low").alias("start"), F.least("end", "high").alias("end")
    )
    earlier = Window.partitionBy(*parent_key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.max("end").over(earlier))
    waited = inside.where("end > start").withColumn("new", F.greatest(new, F.lit(0))).groupBy(*parent_key).agg(F.sum("new").alias("waited_us"))

    served = with_services(timed, merged_trace_processes(traces), namespace)
    own = served.join(waited.withColumnRenamed("parent_span_id", "span_id"), SPAN_KEY, "left")
    return (
        own.withColumn("timestamp_bucket_s", minute_of_micros("start_time_us"))
        .groupBy(*PARTITION, "timestamp_bucket_s", "service")
        .agg(
            F.count("*").alias("span_count"),
            (F.sum("duration_us") / 1000).alias("total_ms"),
            (F.sum(F.col("duration_us") - F.coalesce("waited_us", F.lit(0))) / 1000).alias("own_ms"),
        )
    )


EDGE_GROUP = PARTITION + ["timestamp_bucket_s", "caller_service", "callee_service"]


def call_edges_by_minute(calls: DataFrame) -> DataFrame:
    """Calls per run, day, searched service, minute, caller and callee.

    Counts, errors and mean/max latency are partial aggregates. The p95 is the
    exact interpolated percentile (``percentile`` at ``0.95 * (n - 1)``), which
    keeps the latencies of one edge-minute together; sampled traces keep these
    groups small.
    """
    return (
        calls.withColumn("timestamp_bucket_s", minute_of_micros("start_time_us"))
        .groupBy(*EDGE_GROUP)
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.sum("error").cast("long").alias("error_count"),
            F.avg("duration_ms").alias("latency_mean_ms"),
            F.percentile("duration_ms", F.lit(0.95)).alias("latency_p95_ms"),
            F.max("duration_ms").alias("latency_max_ms"),
        )
    )


def trace_dedup_summary(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Per run, day and searched service: trace and span rows read, unique and removed."""
    t = traces.groupBy(*PARTITION).agg(
        F.sort_array(F.collect_set("window")).alias("source_windows"),
        F.count("trace_id").alias("source_trace_rows"),
        F.count_distinct("trace_id").alias("unique_trace_ids"),
    )
    valid = spans.where(F.col("trace_id").isNotNull() & F.col("span_id").isNotNull())
    per_key = valid.groupBy(*PARTITION, "trace_id", "span_id").agg(F.count(F.lit(1)).alias("n"))
    s = per_key.groupBy(*PARTITION).agg(
        F.sum("n").cast("long").alias("source_span_rows"), F.count(F.lit(1)).alias("unique_span_keys")
    )
    out = t.join(s, on=PARTITION, how="left").fillna(0, subset=["source_span_rows", "unique_span_keys"])
    return out.select(
        *PARTITION,
        "source_windows",
        "source_trace_rows",
        "unique_trace_ids",
        (F.col("source_trace_rows") - F.col("unique_trace_ids")).alias("removed_duplicate_trace_rows"),
        "source_span_rows",
        "unique_span_keys",
        (F.col("source_span_rows") - F.col("unique_span_keys")).alias("removed_duplicate_span_rows"),
    )


def repeated_traces(traces: DataFrame, limit: int = 20) -> DataFrame:
    """Up to ``limit`` traces per partition that were exported in two or more windows.

    Traces are ranked by their first sighting (smallest window name, then trace
    position). The top-``limit`` filter on ``row_number`` lets Spark keep only
    the leading rows per partition before the shuffle.
    """
    per_trace = (
        traces.where(F.col("trace_id").isNotNull())
        .groupBy(*TRACE_KEY)
        .agg(
            F.min(F.struct("window", "trace_pos")).alias("first_seen"),
            F.sort_array(F.collect_set("window")).alias("windows"),
        )
        .where(F.size("windows") > 1)
    )
    w = Window.partitionBy(*PARTITION).orderBy("first_seen", "trace_id")
    ranked = per_trace.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select(*TRACE_KEY, F.col("rank").cast("int").alias("rank"), "windows")


def assemble_traces(spans: DataFrame, traces: DataFrame) -> DataFrame:
    """Canonical traces: merged processes and warnings with their deduplicated spans nested.

    Spans are nested in (start time, span id) order; ``trace_start_us`` is the
    earliest span start (0 for a trace without spans) and orders the traces
    of a file. One trace's spans are gathered together, bounded by the trace.
    """
    d = dedup_spans(spans)
    span_struct = F.struct(
        F.coalesce("start_time_us", F.lit(0)).cast("long").alias("start_time_us"),
        F.col("span_id"),
        F.col("process_id"),
        F.col("operation_name"),
        F.col("duration_us"),
        F.col("references"),
        F.col("tags"),
    )
    nested = d.groupBy(*TRACE_KEY).agg(F.array_sort(F.collect_list(span_struct)).alias("spans"))
    procs = merged_trace_processes(traces).groupBy(*TRACE_KEY).agg(
        F.collect_list(F.struct("process_id", "service_name")).alias("processes")
    )
    warnings = merged_trace_warnings(traces)
    empty_spans = F.array().cast(nested.schema["spans"].dataType)
    out = warnings.join(procs, TRACE_KEY, "left").join(nested, TRACE_KEY, "left")
    spans_col = F.coalesce(F.col("spans"), empty_spans)
    return out.select(
        *TRACE_KEY,
        F.coalesce(F.array_min(F.transform(spans_col, lambda s: s["start_time_us"])), F.lit(0)).alias("trace_start_us"),
        F.coalesce(F.col("processes"), F.array().cast("array<struct<process_id:string,service_name:string>>")).alias("processes"),
        "warnings",
        spans_col.alias("spans"),
    )
