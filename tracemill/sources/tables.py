"""Readers for the input tables.

Every input is a Parquet table named after its content (``span_exports``,
``metric_files`` ...) below a root folder given by the caller. The readers only
name the table; column pruning and predicate pushdown happen in the scan once
the plan above it selects and filters.
"""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TELEMETRY_TABLES = (
    "log_lines",
    "request_series",
    "schedule_points",
    "runs",
    "run_events",
    "export_windows",
    "metric_files",
    "trace_exports",
    "span_exports",
    "raw_samples",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str):
    """Schema of an input table, used to declare streaming readers."""
    return read_table(spark, root, name).schema


#: Makes Spark delete a query's shuffle files when the query ends instead of at some later garbage collection.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folder of each table written by ``materialize``, for as long as its DataFrame is in use.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the session's checkpoint folder and read it back.

    Used where one result feeds several independent branches of the same job:
    later stages read the written rows instead of recomputing the plan, and a
    lost executor does not force a recomputation from the sources. Writing a
    Parquet table computes the plan once (an eager ``checkpoint()`` computes
    it twice unless cached) and keeps the rows columnar. Its shuffle files are
    dropped once the table is written. The table is deleted
    when the application ends, or earlier by ``discard``.
    """
    from ..streaming.common import checkpoint_root

    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/materialized/{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    kept = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_DROP_SHUFFLES, kept)
    files, location = _file_system(spark, folder)
    files.deleteOnExit(location)
    table = spark.read.schema(df.schema).parquet(folder)
    _written[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Delete a table written by ``materialize`` that nothing reads any more."""
    folder = _written.pop(table, None)
    if folder is not None:
        files, location = _file_system(table.sparkSession, folder)
        files.delete(location, True)


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path`` with exactly these columns, or an empty one if nothing has been written there yet."""
    files, location = _file_system(spark, path)
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if files.exists(location) else empty


def read_run_tables(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """A written run table (``service_minute_features``, ``service_call_edge_minute``, ...) below ``root``.

    Partition folders (``run_id=...``) are discovered, so filters on the run
    read only that run's folders. With a ``schema`` nothing is guessed, so a run called 007 keeps its name, and a table that
    was never written (a run without traces has no edges) is empty.
    """
    path = f"{root.rstrip('/')}/{name}"
    files, location = _file_system(spark, path)
    if schema is not None and not files.exists(location):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        return reader.schema(schema).option("header", True).load(path).select(*schema.names)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.load(path)


def ensure_event_time(table: DataFrame, text: str = "timestamp_bucket_utc", epoch: str = "timestamp_bucket_s") -> DataFrame:
    """Add ``event_time`` from the text time column; epoch seconds are used only when that column is absent or all null.

    Unparseable text gives a null time. Whether the text column holds any value
    is one aggregated flag read by the driver.
    """
    from pyspark.sql import functions as F

    from ..functions.columns import utc_text_to_micros

    has_text = text in table.columns and table.where(F.col(text).isNotNull()).limit(1).count() > 0
    if has_text:
        return table.withColumn("event_time", F.timestamp_micros(utc_text_to_micros(text)))
    return table.withColumn("event_time", F.timestamp_seconds(F.col(epoch)))
