"""Keep a sample table up to date by repeated incremental loads that survive a stop at any point.

Below ``location`` lie the sample table (``samples``, a folder for each load) and the log of finished loads
(``loads``), which holds every run's cursor. A load first writes its new samples and only then its entry in the log, a
single file that appears whole or not at all. A load that was stopped in between has no entry: its samples aren't read, the
cursors stand where they stood, and the next attempt replaces what it left behind.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.exports import increment_windows, stable_metric_increment
from ..sources.tables import discard, materialize, read_written

SAMPLE = ["run_id", "name", "labels", "ts_ms", "value"]
LOG = "run_id string, load_no long, window_start_s long, window_end_s long, rows_read long, rows_added long"


def finished_loads(spark: SparkSession, location: str) -> DataFrame:
    """The log: one row per run and finished load, with the window it read and the rows it read and added."""
    return read_written(spark, f"{location}/loads", LOG)


def saved_cursors(log: DataFrame) -> DataFrame:
    """The end of each run's last finished load (``last_end_s``)."""
    return log.groupBy("run_id").agg(F.max("window_end_s").alias("last_end_s"))


def loaded_samples(samples: DataFrame, location: str, first_load: int = 1) -> DataFrame:
    """The sample table, from load ``first_load`` on; each distinct sample is in it once. ``samples`` gives the columns' types."""
    spark = samples.sparkSession
    last = finished_loads(spark, location).agg(F.max("load_no")).first()[0] or 0
    if last < first_load:
        return samples.select(*SAMPLE).limit(0)
    schema = samples.select(*SAMPLE, F.lit(0).cast("long").alias("load_no")).schema
    stored = spark.read.schema(schema).parquet(f"{location}/samples")
    return stored.where(F.col("load_no").between(first_load, last)).select(*SAMPLE)


def load_increment(samples: DataFrame, runs: DataFrame, now_s: float | Column, location: str, **window) -> bool:
    """Add the samples of every run's next window to the table and advance the cursors; False if no run has a next window.

    ``runs`` names the runs to load; ``now_s`` and ``window`` are those of ``increment_windows``. A window overlaps the one before, so
    samples that were loaded already are recognised and left out: equal ones have all columns equal, nulls and NaN included. Only the
    loads that reach into the new windows are read again.
    """
    spark = samples.sparkSession
    log = finished_loads(spark, location)
    load_no = (log.agg(F.max("load_no")).first()[0] or 0) + 1
    windows = materialize(increment_windows(runs, now_s, saved_cursors(log), **window))
    bounds = windows.agg(F.min("window_start_s").alias("low"), F.max("window_end_s").alias("high")).first()
    if bounds["low"] is None:
        discard(windows)
        return False
    in_reach = F.col("ts_ms").between(bounds["low"] * 1000, bounds["high"] * 1000)
    overlapping = log.join(windows.select("run_id", F.col("window_start_s").alias("low")), "run_id").where("window_end_s >= low")
    first = overlapping.agg(F.min("load_no")).first()[0] or load_no

    fresh = stable_metric_increment(samples.where(in_reach), windows).select(*SAMPLE, F.lit(1).alias("read"))
    known = stable_metric_increment(loaded_samples(samples, location, first).where(in_reach), windows).select(*SAMPLE, F.lit(0).alias("read"))
    counted = fresh.union(known).groupBy(*SAMPLE).agg(F.sum("read").alias("read"), F.min("read").alias("new"))
    counted = materialize(counted)
    counted.where("new = 1").select(*SAMPLE).write.mode("overwrite").parquet(f"{location}/samples/load_no={load_no}")

    totals = counted.groupBy("run_id").agg(F.sum("read").alias("rows_read"), F.sum("new").cast("long").alias("rows_added"))
    entry = windows.join(totals, "run_id", "left").select(
        "run_id",
        F.lit(load_no).cast("long").alias("load_no"),
        "window_start_s",
        "window_end_s",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_read", "rows_added")),
    )
    entry.coalesce(1).write.mode("append").parquet(f"{location}/loads")
    discard(windows)
    discard(counted)
    return True


def _pass_over_gap(samples: DataFrame, behind: DataFrame, load_no: int, location: str, interval_s: int, align_s: int, lag_s: int) -> None:
    """Note the loads from ``load_no`` on that would find nothing as one empty load, which moves the cursors to the end of the gap."""
    later = samples.join(behind, "run_id").where("ts_ms > last_end_s * 1000").groupBy("run_id", "first_s").agg(F.min("ts_ms").alias("ts_ms"))
    needed = F.ceil((F.ceil(F.col("ts_ms") / 1000 / align_s) * align_s + lag_s - F.col("first_s")) / interval_s)
    empty = (later.agg(F.min(needed)).first()[0] or 0) - 1
    if empty >= load_no:
        end = (F.floor((F.col("first_s") + interval_s * empty - lag_s) / align_s) * align_s).cast("long")
        none = F.lit(0).cast("long")
        entry = behind.select("run_id", F.lit(empty).cast("long").alias("load_no"), F.col("last_end_s").alias("window_start_s"), end.alias("window_end_s"))
        entry.select("*", none.alias("rows_read"), none.alias("rows_added")).coalesce(1).write.mode("append").parquet(f"{location}/loads")


def _upcoming(samples: DataFrame, behind: DataFrame, until_s: int, reach_back_s: int) -> DataFrame:
    """A table of the samples from ``reach_back_s`` before each run's cursor until ``until_s`` after its first minute."""
    runs = materialize(behind)  # with a known size, Spark can tell whether the samples need a shuffle to meet it
    near = samples.join(runs, "run_id").where(F.col("ts_ms") <= (F.col("first_s") + until_s) * 1000)
    table = materialize(near.where(F.expr(f"last_end_s is null or ts_ms >= (last_end_s - {reach_back_s}) * 1000")).select(*SAMPLE))
    discard(runs)
    return table


def replay_loads(
    samples: DataFrame, location: str, interval_s: int = 600, align_s: int = 60, lag_s: int = 120, overlap_s: int = 60, **window
) -> DataFrame:
    """Load stored samples as if they had come in live, one load for each ``interval_s``, and return the log of the loads that read any.

    Each run has its own clock, which starts at its first sample's minute. A run is loaded until a window reaches its newest sample.
    Loads that would find nothing are passed over, so a gap of days costs no more than one of minutes. Samples from before 1970 are
    left out. A replay that was stopped goes on with the first load that didn't finish.

    The samples of the next loads are set apart together, as each load would otherwise read all samples. Of ``n`` loads, the square
    root of ``n`` go together, so all samples are read about that many times.
    """
    samples = samples.where("ts_ms >= 0")
    first = (F.floor(F.min("ts_ms") / 1000 / align_s) * align_s).cast("long")
    extent = materialize(samples.groupBy("run_id").agg(first.alias("first_s"), F.max("ts_ms").alias("newest_ms")))

    longest_s = extent.agg(F.max(F.col("newest_ms") / 1000 - F.col("first_s"))).first()[0] or 0
    together = ceil(sqrt(longest_s / interval_s + 1))
    ready, upcoming = 0, None

    def state() -> tuple[int, bool, DataFrame]:
        """Number of the last load, whether it found nothing, and the runs that aren't up to date."""
        log = finished_loads(samples.sparkSession, location)
        last = log.groupBy("load_no").agg(F.sum("rows_read").alias("n")).orderBy(F.desc("load_no")).first()
        behind = extent.join(saved_cursors(log), "run_id", "left").where("last_end_s is null or last_end_s * 1000 < newest_ms")
        return (last.load_no, last.n == 0, behind) if last else (0, False, behind)

    while True:
        done, idle, behind = state()
        if idle:
            _pass_over_gap(samples, behind, done + 1, location, interval_s, align_s, lag_s)
            done, _, behind = state()
        if upcoming is None or done >= ready:
            if upcoming is not None:
                discard(upcoming)
            ready = done + together
            upcoming = _upcoming(samples, behind, interval_s * ready - lag_s, overlap_s + align_s)
        now_s = F.col("first_s") + interval_s * (done + 1)
        if not load_increment(upcoming, behind, now_s, location, align_s=align_s, lag_s=lag_s, overlap_s=overlap_s, **window):
            break
    discard(upcoming)
    discard(extent)
    return finished_loads(samples.sparkSession, location).where("rows_read > 0")
