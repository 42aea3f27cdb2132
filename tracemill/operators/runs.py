"""Run manifests and the run event log.

A run is one load test: its manifest names the injection window and the load
schedule; the append-only event log records launch, schedule start and finish
and process exit. These operators turn both into clean per-run rows and derive
each run's usable minute range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ceil_minute_s, floor_seconds, utc_text_to_micros


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _parsed_runs(runs: DataFrame, scenario_override: str | None) -> DataFrame:
    if scenario_override is not None and scenario_override.strip():
        scenario = F.lit(scenario_override.strip())
    else:
        scenario = _strip(F.coalesce(F.col("scenario_id"), F.lit("None")))
    return runs.select(
        "*",
        scenario.alias("scenario_resolved"),
        utc_text_to_micros("inject_start_utc").alias("inject_start_us"),
        utc_text_to_micros("inject_end_utc").alias("inject_end_us"),
    )


def run_catalog(runs: DataFrame, scenario_override: str | None = None) -> DataFrame:
    """One clean row per usable run: parsed injection times (epoch micros) and resolved scenario.

    A non-blank override beats the manifest's scenario; a null scenario reads as
    the text ``None``. Runs without two parseable injection times are left out
    (see :func:`run_quarantine`).
    """
    p = _parsed_runs(runs, scenario_override)
    # One row per run id (ids are unique in the manifests). Grouping also keeps
    # the parsed times as plain columns, so filters that later plans infer on
    # them do not repeat the text parsing.
    cols = ["scenario_resolved", "status", "inject_start_us", "inject_end_us", "workers", "profile"]
    one = p.groupBy("run_id").agg(F.max_by(F.struct(*cols), F.lit(1)).alias("r"))
    parsed = one.select("run_id", *[F.col("r")[c].alias(c) for c in cols])
    return parsed.where(F.col("inject_start_us").isNotNull() & F.col("inject_end_us").isNotNull()).select(
        "run_id",
        F.col("scenario_resolved").alias("scenario_id"),
        "status",
        "inject_start_us",
        "inject_end_us",
        "workers",
        "profile",
    )


def run_quarantine(runs: DataFrame) -> DataFrame:
    """Manifests set aside because an injection time is missing or unparseable."""
    p = _parsed_runs(runs, None)
    return p.where(F.col("inject_start_us").isNull() | F.col("inject_end_us").isNull()).drop(
        "scenario_resolved", "inject_start_us", "inject_end_us"
    )


def run_effective_bounds(catalog: DataFrame) -> DataFrame:
    """Usable minute range per run: ceil-to-minute injection bounds, one edge minute off each side.

    Both ends are included when trimming. An empty range fails the job.
    """
    start = ceil_minute_s("inject_start_us") + 60
    end = ceil_minute_s("inject_end_us") - 60
    b = catalog.select("run_id", start.alias("effective_start_s"), end.alias("effective_end_s"))
    checked = F.when(
        F.col("effective_end_s") < F.col("effective_start_s"),
        F.raise_error(F.concat(F.lit("empty effective range for run "), F.col("run_id"))),
    ).otherwise(F.col("effective_end_s"))
    return b.select("run_id", "effective_start_s", checked.cast("long").alias("effective_end_s"))


def run_steps(catalog: DataFrame, pad_before_s: int = 300, pad_after_s: int = 300, step_s: int = 60) -> DataFrame:
    """Evaluation grid of each run: ``S - pad + step * k`` up to ``E + pad``.

    ``S`` and ``E`` are the injection bounds truncated to whole seconds. Returns
    one row per run with ``base_s`` (the first step), ``last_k`` and ``step_s``,
    so samples can be mapped to steps arithmetically instead of by a range join.
    """
    s = floor_seconds("inject_start_us")
    e = floor_seconds("inject_end_us")
    base = s - pad_before_s
    span = e + pad_after_s - base
    last_k = F.floor(span / F.lit(step_s)).cast("long")
    return catalog.select(
        "run_id", base.cast("long").alias("base_s"), last_k.alias("last_k"), F.lit(step_s).cast("long").alias("step_s")
    ).where(F.col("last_k") >= 0)


EVENTS = ("launch_requested", "schedule_started", "schedule_finished", "process_exit")


def run_event_timeline(events: DataFrame) -> DataFrame:
    """One row per run: first time of each event, the exit code and line counts.

    ``exit_code`` is the largest code among ``process_exit`` lines at the latest
    exit time. ``distinct_lines`` counts lines after removing exact repeats
    (nulls compare equal).
    """
    t = events.withColumn("event_us", utc_text_to_micros("utc"))
    exit_rows = F.col("event") == "process_exit"
    aggs = [
        F.min(F.when(F.col("event") == e, F.col("event_us"))).alias(f"{e}_us") for e in EVENTS
    ]
    per_run = t.groupBy("run_id").agg(
        *aggs,
        F.max_by(
            F.when(exit_rows, F.col("exit_code")),
            F.when(exit_rows, F.struct(F.col("event_us"), F.col("exit_code"))),
        ).alias("exit_code"),
        F.count(F.lit(1)).alias("event_lines"),
    )
    distinct = events.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_lines"))
    out = per_run.join(distinct, "run_id", "left")
    return out.select(
        "run_id",
        *[F.timestamp_micros(f"{e}_us").alias(f"{e}_at") for e in EVENTS],
        F.col("exit_code").cast("int").alias("exit_code"),
        "event_lines",
        "distinct_lines",
    )
