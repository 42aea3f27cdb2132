"""Keep the feature and edge tables current while metric, span and trace windows land, in any order.

Each input has a stream of its own. A batch stores its rows by run and export day and notes which of these it touched. The
tables are then brought up to date for all noted days, whichever input touched them, so traces that land after their metrics
count as well. The note of what is up to date is written last: a stop at any point only repeats work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import features as feat
from ..operators.runs import run_catalog
from ..plans.prepare import prepare_frames
from ..sources.connectors import METRIC_FILES_SCHEMA, SPAN_EXPORTS_SCHEMA, TRACE_EXPORTS_SCHEMA
from ..sources.tables import read_written
from .common import file_stream, run_available, write_batch

DAY = ["run_id", "day"]
INPUTS = {"metric_files": METRIC_FILES_SCHEMA, "span_exports": SPAN_EXPORTS_SCHEMA, "trace_exports": TRACE_EXPORTS_SCHEMA}
TOUCHED = "run_id string, day string, batch_id long"
CURRENT = "input string, batch_id long"
#: Run-days recomputed in one job, which bounds the partition filter of a backfill.
DAYS_AT_ONCE = 200


def ingest(spark: SparkSession, name: str, path: str, location: str, max_files: int) -> None:
    """Store the files of one input that have landed since the last time, and note the run-days that they touch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.repartition(*DAY), f"{location}/{name}", batch_id, DAY)
        write_batch(batch.select(*DAY).distinct(), f"{location}/touched/{name}", batch_id)

    run_available(file_stream(spark, path, max_files, INPUTS[name]), f"{location}/checkpoints/{name}", process)


def _up_to_date(spark: SparkSession, location: str) -> dict[str, int]:
    """The last batch of each input that the tables include."""
    noted = read_written(spark, f"{location}/current", CURRENT)
    return {r.input: r.batch_id for r in noted.groupBy("input").agg(F.max("batch_id").alias("batch_id")).collect()}


def refresh(spark: SparkSession, runs: DataFrame, location: str) -> list[tuple[str, str]]:
    """Recompute the rows of every run-day touched since the last refresh, and return these run-days."""
    done, latest, days = _up_to_date(spark, location), [], set()
    for name in INPUTS:
        new = read_written(spark, f"{location}/touched/{name}", TOUCHED).where(F.col("batch_id") > done.get(name, -1))
        rows = new.groupBy(*DAY).agg(F.max("batch_id").alias("batch_id")).collect()
        days |= {(r.run_id, r.day) for r in rows}
        if rows:
            latest.append((name, max(r.batch_id for r in rows)))
    ordered = sorted(days)
    for low in range(0, len(ordered), DAYS_AT_ONCE):
        part = ordered[low : low + DAYS_AT_ONCE]
        wanted = F.broadcast(spark.createDataFrame(part, "run_id string, day string"))
        in_folders = F.col("run_id").isin(*{run for run, _ in part}) & F.col("day").isin(*{day for _, day in part})
        stored = [read_written(spark, f"{location}/{name}", schema).where(in_folders).join(wanted, DAY, "left_semi") for name, schema in INPUTS.items()]
        prepared = prepare_frames(runs, *stored, materialized=True)
        for rows, table in ((prepared.features_before_dedup, "features"), (prepared.edges_trimmed, "edges")):
            writer = rows.repartition(*DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*DAY).parquet(f"{location}/staged_{table}")
    if latest:
        spark.createDataFrame(latest, CURRENT).coalesce(1).write.mode("append").parquet(f"{location}/current")
    return ordered


def minute_tables(spark: SparkSession, runs: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """The feature and edge tables as of the last refresh.

    What crosses days -- the earliest day of a minute wins, services are numbered within their run -- is settled here, since a new
    service shifts all later numbers.
    """
    nothing = [spark.createDataFrame([], schema) for schema in INPUTS.values()]
    shape = prepare_frames(runs, *nothing)
    staged = []
    for rows, table in ((shape.features_before_dedup, "features"), (shape.edges_trimmed, "edges")):
        staged.append(read_written(spark, f"{location}/staged_{table}", StructType([f for f in rows.schema])))
    before, edges = staged
    catalog, index = run_catalog(runs), feat.service_index(before)
    kept = feat.edges_with_feature_days(edges, before)
    return feat.service_minute_features(before, catalog, index), feat.service_call_edge_minute(kept, catalog, index)


def follow_minute_tables(
    spark: SparkSession, files_path: str, spans_path: str, traces_path: str, runs: DataFrame, location: str, max_files: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Take in whatever has landed at the three paths, refresh the days it touches, and return the feature and edge tables."""
    for name, path in zip(INPUTS, (files_path, spans_path, traces_path), strict=True):
        ingest(spark, name, path, location, max_files)
    refresh(spark, runs, location)
    return minute_tables(spark, runs, location)
